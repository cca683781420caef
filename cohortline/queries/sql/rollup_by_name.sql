SELECT patient_identifier,
       avg(days_after_initial_gk) AS days_after_initial_gk_mean,
       max(days_after_initial_gk) AS days_after_initial_gk_max,
       coalesce(sum(gk_count), 0) AS gk_count_sum, max(gk_count) AS gk_count_max,
       coalesce(sum(num_targets), 0) AS num_targets_sum, max(num_targets) AS num_targets_max,
       coalesce(sum(total_targets), 0) AS total_targets_sum, max(total_targets) AS total_targets_max,
       avg(largest_target_in_plan) AS largest_target_in_plan_mean,
       max(largest_target_in_plan) AS largest_target_in_plan_max,
       avg(target_volume) AS target_volume_mean, max(target_volume) AS target_volume_max,
       avg(piv_cc) AS piv_cc_mean, max(piv_cc) AS piv_cc_max,
       avg(pci) AS pci_mean, max(pci) AS pci_max,
       avg(gri) AS gri_mean, max(gri) AS gri_max,
       avg(margin_dose) AS margin_dose_mean, max(margin_dose) AS margin_dose_max,
       avg(percent_isodose) AS percent_isodose_mean, max(percent_isodose) AS percent_isodose_max,
       avg(v12_cc) AS v12_cc_mean, max(v12_cc) AS v12_cc_max,
       avg(max_dose_plan) AS max_dose_plan_mean, max(max_dose_plan) AS max_dose_plan_max,
       avg(beam_on_time_min) AS beam_on_time_min_mean, max(beam_on_time_min) AS beam_on_time_min_max,
       coalesce(sum(total_vol_all_targets), 0) AS total_vol_all_targets_sum,
       max(total_vol_all_targets) AS total_vol_all_targets_max,
       coalesce(sum(total_vol_all_targets_ts), 0) AS total_vol_all_targets_ts_sum,
       max(total_vol_all_targets_ts) AS total_vol_all_targets_ts_max,
       coalesce(sum(num_gk_targets), 0) AS num_gk_targets_sum, max(num_gk_targets) AS num_gk_targets_max,
       coalesce(sum(total_num_tumors_gk), 0) AS total_num_tumors_gk_sum,
       max(total_num_tumors_gk) AS total_num_tumors_gk_max,
       coalesce(sum(num_lobar_gk), 0) AS num_lobar_gk_sum, max(num_lobar_gk) AS num_lobar_gk_max,
       coalesce(sum(num_brainstem_gk), 0) AS num_brainstem_gk_sum, max(num_brainstem_gk) AS num_brainstem_gk_max,
       coalesce(sum(num_thal_bg_gk), 0) AS num_thal_bg_gk_sum, max(num_thal_bg_gk) AS num_thal_bg_gk_max,
       coalesce(sum(num_cerebellum_gk), 0) AS num_cerebellum_gk_sum, max(num_cerebellum_gk) AS num_cerebellum_gk_max,
       coalesce(sum(num_skull_gk), 0) AS num_skull_gk_sum, max(num_skull_gk) AS num_skull_gk_max,
       avg(xdimension_largest) AS xdimension_largest_mean, max(xdimension_largest) AS xdimension_largest_max,
       avg(ydimension_largest) AS ydimension_largest_mean, max(ydimension_largest) AS ydimension_largest_max,
       avg(zdimension_largest) AS zdimension_largest_mean, max(zdimension_largest) AS zdimension_largest_max,
       avg(max_linear_dimension_largest) AS max_linear_dimension_largest_mean,
       max(max_linear_dimension_largest) AS max_linear_dimension_largest_max,
       avg(target_volume_largest) AS target_volume_largest_mean,
       max(target_volume_largest) AS target_volume_largest_max,
       avg(piv_cc_largest) AS piv_cc_largest_mean, max(piv_cc_largest) AS piv_cc_largest_max,
       avg(coverage_largest) AS coverage_largest_mean, max(coverage_largest) AS coverage_largest_max,
       avg(pci_largest) AS pci_largest_mean, max(pci_largest) AS pci_largest_max,
       avg(gri_largest) AS gri_largest_mean, max(gri_largest) AS gri_largest_max,
       avg(margin_dose_largest) AS margin_dose_largest_mean, max(margin_dose_largest) AS margin_dose_largest_max,
       avg(percent_isodose_largest) AS percent_isodose_largest_mean,
       max(percent_isodose_largest) AS percent_isodose_largest_max,
       avg(v12_cc_largest) AS v12_cc_largest_mean, max(v12_cc_largest) AS v12_cc_largest_max,
       coalesce(sum(num_isocenters_largest), 0) AS num_isocenters_largest_sum,
       max(num_isocenters_largest) AS num_isocenters_largest_max,
       avg(max_dose_largest) AS max_dose_largest_mean, max(max_dose_largest) AS max_dose_largest_max,
       avg(min_dose_largest) AS min_dose_largest_mean, max(min_dose_largest) AS min_dose_largest_max,
       avg(mean_dose_largest) AS mean_dose_largest_mean, max(mean_dose_largest) AS mean_dose_largest_max,
       avg(beam_on_time) AS beam_on_time_mean, max(beam_on_time) AS beam_on_time_max,
       avg(kps_at_gks) AS kps_at_gks_mean, max(kps_at_gks) AS kps_at_gks_max
FROM build_plans_wide
WHERE patient_identifier IS NOT NULL
GROUP BY patient_identifier
