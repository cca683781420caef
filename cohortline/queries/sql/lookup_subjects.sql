SELECT lookup_id, patient_id, line_no IS NOT NULL AS found, line_no, age, primary_histology
FROM (SELECT DISTINCT lookup_id, patient_id FROM curve_lookups)
LEFT JOIN cohort_patients ON patient_identifier::VARCHAR = patient_id
