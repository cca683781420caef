SELECT patient_identifier,
       coalesce(sum(num_gk_targets), 0) AS num_gk_targets_sum, max(num_gk_targets) AS num_gk_targets_max,
       coalesce(sum(total_num_tumors_gk), 0) AS total_num_tumors_gk_sum,
       max(total_num_tumors_gk) AS total_num_tumors_gk_max,
       coalesce(sum(num_lobar_gk), 0) AS num_lobar_gk_sum, max(num_lobar_gk) AS num_lobar_gk_max,
       coalesce(sum(num_brainstem_gk), 0) AS num_brainstem_gk_sum, max(num_brainstem_gk) AS num_brainstem_gk_max,
       coalesce(sum(num_thal_bg_gk), 0) AS num_thal_bg_gk_sum, max(num_thal_bg_gk) AS num_thal_bg_gk_max,
       coalesce(sum(num_cerebellum_gk), 0) AS num_cerebellum_gk_sum, max(num_cerebellum_gk) AS num_cerebellum_gk_max,
       coalesce(sum(num_skull_gk), 0) AS num_skull_gk_sum, max(num_skull_gk) AS num_skull_gk_max,
       avg(margin_dose) AS margin_dose_mean, max(margin_dose) AS margin_dose_max,
       avg(beam_on_time_min) AS beam_on_time_min_mean, max(beam_on_time_min) AS beam_on_time_min_max,
       avg(largest_target_volume_cc) AS largest_target_volume_cc_mean,
       max(largest_target_volume_cc) AS largest_target_volume_cc_max,
       avg(max_linear_dimension_largest) AS max_linear_dimension_largest_mean,
       max(max_linear_dimension_largest) AS max_linear_dimension_largest_max,
       avg(xdimension_largest) AS xdimension_largest_mean, max(xdimension_largest) AS xdimension_largest_max,
       avg(ydimension_largest) AS ydimension_largest_mean, max(ydimension_largest) AS ydimension_largest_max,
       avg(zdimension_largest) AS zdimension_largest_mean, max(zdimension_largest) AS zdimension_largest_max,
       avg(piv_cc_largest) AS piv_cc_largest_mean, max(piv_cc_largest) AS piv_cc_largest_max,
       avg(v12_cc_largest) AS v12_cc_largest_mean, max(v12_cc_largest) AS v12_cc_largest_max,
       avg(margin_dose_largest) AS margin_dose_largest_mean, max(margin_dose_largest) AS margin_dose_largest_max,
       avg(percent_isodose_largest) AS percent_isodose_largest_mean,
       max(percent_isodose_largest) AS percent_isodose_largest_max,
       avg(pci_largest) AS pci_largest_mean, max(pci_largest) AS pci_largest_max,
       avg(gri_largest) AS gri_largest_mean, max(gri_largest) AS gri_largest_max,
       avg(max_dose_largest) AS max_dose_largest_mean, max(max_dose_largest) AS max_dose_largest_max,
       avg(min_dose_largest) AS min_dose_largest_mean, max(min_dose_largest) AS min_dose_largest_max,
       avg(mean_dose_largest) AS mean_dose_largest_mean, max(mean_dose_largest) AS mean_dose_largest_max
FROM build_plans
WHERE patient_identifier IS NOT NULL
GROUP BY patient_identifier
