-- The metrics of each run as a whole, per horizon and per fold. The AUC is the rank-sum statistic.
WITH sliced AS (
    SELECT *, unnest(['horizon', 'horizon', 'fold']) AS cut, unnest(['all', horizon_m::VARCHAR, fold::VARCHAR]) AS part
    FROM usable_scores
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(y) OVER (PARTITION BY run_name, cut, part ORDER BY y_pred DESC) AS precision_so_far
    FROM sliced
    WINDOW rising AS (PARTITION BY run_name, cut, part ORDER BY y_pred)
)
SELECT run_name, cut, part, count(*) AS n_rows, sum(y)::BIGINT AS n_pos,
       (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
       avg(precision_so_far) FILTER (y = 1) AS average_precision, avg((y_pred - y) ^ 2) AS brier
FROM ranked
GROUP BY run_name, cut, part
