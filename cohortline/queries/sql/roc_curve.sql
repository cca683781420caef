WITH levels AS (
    SELECT run_name, y_pred AS threshold, sum(y) AS pos, sum(1 - y) AS neg FROM usable_scores GROUP BY ALL
    UNION ALL
    SELECT DISTINCT run_name, 2, 0, 0 FROM usable_scores
)
SELECT run_name, row_number() OVER falling - 1 AS point_no, threshold,
       (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(pos) OVER (PARTITION BY run_name), 0) AS tpr,
       fp / nullif(sum(neg) OVER (PARTITION BY run_name), 0) AS fpr
FROM levels
WINDOW falling AS (PARTITION BY run_name ORDER BY threshold DESC)
