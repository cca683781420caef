SELECT line_no, patient_identifier, age_diagnosis AS age, primary_cancer AS primary_histology,
       extracranial_disease_status AS extracranial_disease, kps_at_gks AS kps_pre_gk, total_fu_time,
       days_to_death_from_gk, label_os_180d, label_os_365d, label_os_any
FROM cleaned_records JOIN label_uncensored USING (line_no)
QUALIFY line_no = min(line_no) OVER (PARTITION BY patient_identifier)
