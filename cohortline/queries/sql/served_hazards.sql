-- Every stored patient's hazards when gaps take the cohort's medians.
SELECT p.patient_identifier, p.horizon_m AS month,
       1 / (1 + exp(-sum(slope * (coalesce(value, fill_value) - center)))) AS hazard
FROM (SELECT *, unnest((SELECT list(t) FROM served_terms t), recursive := true) FROM expand_person_period) p
LEFT JOIN patient_feature_values v
    ON v.patient_identifier = p.patient_identifier AND v.month = p.horizon_m AND v.feature = p.feature
GROUP BY ALL
