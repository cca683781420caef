"""DataFrame operators: joins, rollups, labels, profiles, folds, metrics and curves."""
