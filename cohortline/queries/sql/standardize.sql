SELECT line_no,
       (COLUMNS('(.*)_filled') - avg(COLUMNS('(.*)_filled')) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS('(.*)_filled')) OVER (), 0), 1) AS "\1_scaled"
FROM impute_median
