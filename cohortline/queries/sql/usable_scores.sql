-- The held-out predictions that have a label and a probability.
SELECT * FROM holdout_scores WHERE y IN (0, 1) AND y_pred BETWEEN 0 AND 1 AND NOT isnan(y_pred)
