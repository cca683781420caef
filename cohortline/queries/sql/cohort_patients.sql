-- The first record of every identified patient.
SELECT * FROM build_patients_wide WHERE patient_identifier IS NOT NULL
