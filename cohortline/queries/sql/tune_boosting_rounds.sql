WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM boosting_trials
    WHERE y IN (0, 1) AND y_pred BETWEEN 0 AND 1 AND NOT isnan(y_pred)
    WINDOW rising AS (PARTITION BY label_name, fold, rounds ORDER BY y_pred)
), candidates AS (
    SELECT label_name, fold, rounds,
           (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM ranked
    GROUP BY ALL
), best AS (
    SELECT label_name, fold, coalesce(first(rounds ORDER BY auc DESC, rounds) FILTER (auc IS NOT NULL), 200)
           AS best_rounds, max(auc) AS best_auc
    FROM candidates
    GROUP BY ALL
)
SELECT *, greatest(floor(median(best_rounds) OVER (PARTITION BY label_name)), 200)::INT AS final_rounds FROM best
