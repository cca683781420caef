WITH monthly AS (
    SELECT run_name, patient_identifier::VARCHAR AS patient_id, horizon_m AS month, avg(y_pred) AS h,
           product(1 - avg(y_pred)) OVER (PARTITION BY run_name, patient_identifier ORDER BY horizon_m) AS s
    FROM holdout_scores
    WHERE patient_identifier IS NOT NULL AND y_pred BETWEEN 0 AND 1 AND NOT isnan(y_pred)
    GROUP BY run_name, patient_identifier, horizon_m
)
SELECT run_name, patient_id, list(month ORDER BY month) AS months, list(h ORDER BY month) AS hazard,
       list(s ORDER BY month) AS survival, list(1 - s ORDER BY month) AS cum_mortality
FROM monthly
GROUP BY run_name, patient_id
