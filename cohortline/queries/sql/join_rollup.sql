SELECT * FROM cohort_patients LEFT JOIN rollup_by_name USING (patient_identifier)
