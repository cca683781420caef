SELECT feature, count(value) AS n_filled, median(value) AS median
FROM (SELECT DISTINCT feature FROM model_terms WHERE model_name = 'os_dts' AND feature <> '(intercept)')
LEFT JOIN patient_feature_values USING (feature)
GROUP BY feature
