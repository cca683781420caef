SELECT g.line_no, patient_identifier, label_os_180d, label_os_365d, label_os_any, kps_pre_gk
FROM raw_gkdetails g LEFT JOIN build_patients USING (patient_identifier)
