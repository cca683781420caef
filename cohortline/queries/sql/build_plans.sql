SELECT g.line_no, g.patient_identifier, g.gk_id, g.margin_dose, g.beam_on_time AS beam_on_time_min,
       num_gk_targets, total_num_tumors_gk, num_lobar_gk, num_brainstem_gk, num_thal_bg_gk, num_cerebellum_gk,
       num_skull_gk, xdimension_largest, ydimension_largest, zdimension_largest, max_linear_dimension_largest,
       target_volume_largest AS largest_target_volume_cc, planned_isodose_volume_largest AS piv_cc_largest,
       volume_12gy_largest AS v12_cc_largest, num_isocenters_largest, margin_dose_largest, percent_isodose_largest,
       pci_largest, gri_largest, v.max_dose AS max_dose_largest, min_dose AS min_dose_largest,
       mean_dose AS mean_dose_largest, label_rn_180d, label_rn_365d, label_rn_any,
       label_os_180d, label_os_365d, label_os_any, kps_pre_gk
FROM cleaned_plans g
LEFT JOIN cleaned_visits v ON v.gk_id = g.gk_id
LEFT JOIN label_event_windows n ON n.patient_identifier = g.patient_identifier
LEFT JOIN build_patients p ON p.patient_identifier = g.patient_identifier
