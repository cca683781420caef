SELECT (SELECT count(*) FROM cohort_patients) AS n_patients, count(*)::INT AS n_features,
       [3, 6, 9, 12, 15, 18, 21, 24] AS intervals, EXISTS (SELECT 1 FROM raw_gkdetails) AS has_plans,
       count(median)::INT AS medians_nonnull
FROM cohort_medians
