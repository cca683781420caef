-- Patient records with the death labels that respect censoring.
SELECT line_no, exported_at, patient_identifier, age_diagnosis AS age, primary_cancer AS primary_histology,
       extracranial_text AS extracranial_disease, days_to_death_from_gk, total_fu_time,
       CASE WHEN days_to_death_from_gk BETWEEN 0 AND 180 THEN 1 WHEN total_fu_time >= 180 THEN 0 END AS label_os_180d,
       CASE WHEN days_to_death_from_gk BETWEEN 0 AND 365 THEN 1 WHEN total_fu_time >= 365 THEN 0 END AS label_os_365d,
       CASE WHEN days_to_death_from_gk IS NOT NULL THEN 1 WHEN total_fu_time IS NOT NULL THEN 0 END AS label_os_any
FROM cleaned_records
