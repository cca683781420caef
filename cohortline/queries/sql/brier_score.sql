SELECT run_name, part::INT AS fold, brier FROM slice_metrics WHERE cut = 'fold'
