SELECT run_name, sum(n_rows)::BIGINT AS n_samples, count(*)::INT AS n_folds, avg(auc) AS cv_auc_mean,
       stddev_pop(auc) AS cv_auc_std, avg(average_precision) AS cv_aupr_mean, avg(brier) AS cv_brier_mean
FROM slice_metrics
WHERE cut = 'fold'
GROUP BY run_name
