SELECT gk_id, line_no, patient_identifier, target_working_label
FROM raw_gkdetails
QUALIFY line_no = min(line_no) OVER (PARTITION BY gk_id)
