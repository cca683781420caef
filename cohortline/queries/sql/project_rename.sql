SELECT line_no, patient_identifier, gk_id, days_after_initial_gk, gk_count, target_count AS num_targets,
       total_targets, largest_target_in_plan, target_working_label, target_volume, planned_isodose_volume AS piv_cc,
       pci, gri, margin_dose, percent_isodose, volume_12gy AS v12_cc, max_dose AS max_dose_plan,
       beam_on_time AS beam_on_time_min, total_vol_all_targets
FROM cleaned_plans
