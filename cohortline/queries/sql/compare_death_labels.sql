WITH outcome AS (SELECT days_to_death_from_gk AS d, total_fu_time AS fu, * FROM labelled_records),
verdicts AS (
    SELECT '180d' AS horizon, label_os_180d AS standard, d <= 180 AS wide,
           CASE WHEN d <= 182.625 THEN 1 WHEN fu >= 182.625 THEN 0 END AS grid
    FROM outcome
    UNION ALL
    SELECT '365d', label_os_365d, d <= 365, CASE WHEN d <= 365.25 THEN 1 WHEN fu >= 365.25 THEN 0 END FROM outcome
    UNION ALL
    SELECT 'any', label_os_any, d > 0, NULL FROM outcome
)
SELECT horizon, coalesce(standard, -1) AS standard_label, coalesce(wide, false)::INT AS wide_label,
       coalesce(grid, -1) AS grid_label, count(*) AS n_rows
FROM verdicts
GROUP BY ALL
