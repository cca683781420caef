"""Feature preprocessing, logistic regression and boosted trees with monotonic constraints, trained on Spark."""
