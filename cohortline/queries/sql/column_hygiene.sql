WITH profile AS (
    SELECT column_name, count(*) AS n_rows, count(value) AS n_filled, count(DISTINCT value) = 1 AS uniform
    FROM build_plans_wide UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, patient_identifier, gk_id, target_working_label))))
    GROUP BY column_name
)
SELECT column_name, n_rows, n_filled,
       CASE WHEN n_filled = 0 THEN 'all_missing' WHEN n_filled * 20 < n_rows THEN 'high_missing'
            WHEN uniform THEN 'low_variance_num' ELSE 'kept' END AS survival_verdict,
       CASE WHEN n_filled = 0 THEN 'all_missing' WHEN n_filled * 200 <= n_rows THEN 'high_missing'
            WHEN uniform THEN 'low_variance_num' ELSE 'kept' END AS extended_verdict,
       CASE WHEN n_filled = 0 THEN 'all_missing' ELSE 'kept' END AS necrosis_verdict
FROM profile
