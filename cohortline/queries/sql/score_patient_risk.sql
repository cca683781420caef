WITH parts AS (
    SELECT line_no, patient_identifier, model_name,
           slope * (coalesce(CASE feature WHEN 'age' THEN age
                                          WHEN 'kps_pre_gk' THEN kps_pre_gk
                                          WHEN 'primary_histology' THEN (primary_histology = category)::INT
                                          WHEN 'extracranial_disease' THEN (extracranial_disease = category)::INT END,
                             fill_value) - center) AS part
    FROM build_patients JOIN deployed_terms ON model_name IN ('os_180d', 'os_365d')
)
SELECT line_no, patient_identifier,
       1 / (1 + exp(-sum(part) FILTER (model_name = 'os_180d'))) AS prob_death_180d,
       1 / (1 + exp(-sum(part) FILTER (model_name = 'os_365d'))) AS prob_death_365d
FROM parts
GROUP BY ALL
