SELECT g.*, v.total_vol_all_targets AS total_vol_all_targets_ts, num_gk_targets, total_num_tumors_gk, num_lobar_gk,
       num_brainstem_gk, num_thal_bg_gk, num_cerebellum_gk, num_skull_gk, xdimension_largest, ydimension_largest,
       zdimension_largest, max_linear_dimension_largest, target_volume_largest,
       planned_isodose_volume_largest AS piv_cc_largest, coverage_largest, pci_largest, gri_largest,
       margin_dose_largest, percent_isodose_largest, volume_12gy_largest AS v12_cc_largest, num_isocenters_largest,
       max_dose AS max_dose_largest, min_dose AS min_dose_largest, mean_dose AS mean_dose_largest, beam_on_time,
       kps_at_gks
FROM project_rename g LEFT JOIN cleaned_visits v ON v.gk_id = g.gk_id
