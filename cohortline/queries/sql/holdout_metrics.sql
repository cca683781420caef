SELECT run_name, part AS horizon, n_rows, n_pos, auc, average_precision, brier FROM slice_metrics WHERE cut = 'horizon'
