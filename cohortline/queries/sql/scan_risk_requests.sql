WITH fields AS (
    SELECT id AS request_id, model_name, name, text, number,
           name = '' OR kind = 'NULL'
           OR if(name IN ('sex', 'primary_histology', 'extracranial_disease'), kind = 'VARCHAR', number IS NOT NULL)
               AS fits
    FROM (SELECT DISTINCT request_id AS id, model_name FROM risk_requests)
    LEFT JOIN risk_request_fields ON request_id = id AND list_contains(
        if(starts_with(model_name, 'rn'),
           ['', 'margin_dose', 'v12_cc', 'largest_target_volume_cc', 'num_targets', 'piv_cc', 'beam_on_time_min'],
           ['', 'age', 'baseline_kps', 'sex', 'primary_histology', 'extracranial_disease']),
        name)
)
SELECT request_id, model_name, valid,
       max(number) FILTER (valid AND name = 'margin_dose') AS margin_dose,
       max(number) FILTER (valid AND name = 'v12_cc') AS v12_cc,
       max(number) FILTER (valid AND name = 'largest_target_volume_cc') AS largest_target_volume_cc,
       max(number) FILTER (valid AND name = 'num_targets') AS num_targets,
       max(number) FILTER (valid AND name = 'piv_cc') AS piv_cc,
       max(number) FILTER (valid AND name = 'beam_on_time_min') AS beam_on_time_min,
       max(number) FILTER (valid AND name = 'age') AS age,
       max(number) FILTER (valid AND name = 'baseline_kps') AS baseline_kps,
       max(text) FILTER (valid AND name = 'sex') AS sex,
       max(text) FILTER (valid AND name = 'primary_histology') AS primary_histology,
       max(text) FILTER (valid AND name = 'extracranial_disease') AS extracranial_disease
FROM (SELECT *, coalesce(bool_and(fits) OVER (PARTITION BY request_id), false) AS valid FROM fields)
GROUP BY request_id, model_name, valid
