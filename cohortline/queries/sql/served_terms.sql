-- The survival model's terms with the cohort's medians as fill values.
SELECT feature, coalesce(median, fill_value) AS fill_value, center, slope
FROM deployed_terms LEFT JOIN cohort_medians USING (feature)
WHERE model_name = 'os_dts'
