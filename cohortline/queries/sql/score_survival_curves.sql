WITH hazards AS (
    SELECT p.patient_identifier, p.horizon_m AS month,
           1 / (1 + exp(-sum(slope * (coalesce(value, fill_value) - center)))) AS hazard
    FROM expand_person_period p
    JOIN deployed_terms t ON model_name = 'os_dts'
    LEFT JOIN patient_feature_values v
        ON v.patient_identifier = p.patient_identifier AND v.month = p.horizon_m AND v.feature = t.feature
    GROUP BY ALL
)
SELECT *, product(1 - hazard) OVER (PARTITION BY patient_identifier ORDER BY month) AS survival,
       1 - survival AS cum_mortality
FROM hazards
