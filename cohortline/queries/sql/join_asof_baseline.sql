SELECT patient_identifier, visit_line_no, visit_day, v.kps_pre_gk
FROM cohort_patients LEFT JOIN baseline_visits v USING (patient_identifier)
