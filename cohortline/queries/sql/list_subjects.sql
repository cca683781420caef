SELECT row_number() OVER (ORDER BY patient_identifier)::INT AS place, patient_identifier::VARCHAR AS patient_id
FROM cohort_patients
QUALIFY place <= 200
