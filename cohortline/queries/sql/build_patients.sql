SELECT r.* EXCLUDE (exported_at), v.kps_pre_gk
FROM labelled_records r LEFT JOIN baseline_visits v USING (patient_identifier)
