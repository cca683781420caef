WITH periods AS (
    SELECT *, unnest([3, 6, 9, 12, 15, 18, 21, 24]) AS month FROM scan_curve_requests WHERE valid
), sent AS (
    SELECT request_id, feature, value
    FROM scan_curve_requests
    UNPIVOT (value FOR feature IN (age, primary_histology, extracranial_disease, kps_pre_gk, total_fu_time))
    UNION ALL
    SELECT * FROM rollup_nested
), hazards AS (
    SELECT request_id, patient_id, month,
           1 / (1 + exp(-sum(slope * (
               CASE WHEN feature = 'interval_months' THEN month
                    WHEN isinf(value) THEN 0
                    ELSE coalesce(value, fill_value) END - center)))) AS hazard
    FROM (SELECT *, unnest((SELECT list(t) FROM served_terms t), recursive := true) FROM periods)
    LEFT JOIN sent USING (request_id, feature)
    GROUP BY request_id, patient_id, month
)
SELECT *, product(1 - hazard) OVER (PARTITION BY request_id ORDER BY month) AS survival, 1 - survival AS cum_mortality
FROM hazards
