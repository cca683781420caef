SELECT patient_identifier, age, kps_pre_gk, g.line_no AS plan_line_no, margin_dose, v12_cc, num_gk_targets
FROM cohort_patients LEFT JOIN build_plans_wide g USING (patient_identifier)
