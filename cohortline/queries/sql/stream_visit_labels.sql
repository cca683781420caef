SELECT l.*, kps_pre_gk FROM visit_labels l LEFT JOIN baseline_visits USING (patient_identifier)
