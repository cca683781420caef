WITH sums AS (
    SELECT request_id,
           sum(slope * (coalesce(CASE feature
               WHEN 'margin_dose' THEN margin_dose
               WHEN 'v12_cc' THEN v12_cc
               WHEN 'largest_target_volume_cc' THEN largest_target_volume_cc
               WHEN 'num_targets' THEN num_targets
               WHEN 'piv_cc' THEN piv_cc
               WHEN 'beam_on_time_min' THEN beam_on_time_min
               WHEN 'age' THEN age
               WHEN 'baseline_kps' THEN baseline_kps
               WHEN 'kps_pre_gk' THEN baseline_kps
               WHEN 'sex' THEN (sex = category)::INT
               WHEN 'primary_histology' THEN (primary_histology = category)::INT
               WHEN 'extracranial_disease' THEN (extracranial_disease = category)::INT
           END, fill_value) - center)) AS log_odds
    FROM scan_risk_requests JOIN deployed_terms USING (model_name)
    WHERE valid
    GROUP BY request_id
)
SELECT request_id, model_name,
       CASE WHEN NOT valid THEN 'invalid' WHEN log_odds IS NULL THEN 'no_model' ELSE 'ok' END AS status,
       1 / (1 + exp(-log_odds)) AS probability
FROM scan_risk_requests LEFT JOIN sums USING (request_id)
