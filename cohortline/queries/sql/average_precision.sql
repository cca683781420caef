SELECT run_name, part::INT AS fold, average_precision FROM slice_metrics WHERE cut = 'fold'
