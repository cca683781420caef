SELECT run_name, part::INT AS fold, auc FROM slice_metrics WHERE cut = 'fold'
