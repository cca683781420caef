WITH counted AS (
    SELECT patient_identifier,
           count(*) FILTER (days_after_initial_gk <= 0) AS n_first,
           count(*) FILTER (days_after_initial_gk > 0) AS n_later,
           count(*) FILTER (days_after_initial_gk IS NULL) AS n_undated
    FROM project_rename
    WHERE patient_identifier IS NOT NULL
    GROUP BY ALL
), first_day AS (
    SELECT patient_identifier,
           coalesce(sum(total_vol_all_targets), 0) AS total_vol_all_targets_sum,
           max(total_vol_all_targets) AS total_vol_all_targets_max,
           avg(margin_dose) AS margin_dose_mean, max(margin_dose) AS margin_dose_max,
           avg(v12_cc) AS v12_cc_mean, max(v12_cc) AS v12_cc_max,
           avg(beam_on_time_min) AS beam_on_time_min_mean, max(beam_on_time_min) AS beam_on_time_min_max
    FROM project_rename
    WHERE days_after_initial_gk <= 0
    GROUP BY patient_identifier
)
SELECT * FROM counted LEFT JOIN first_day USING (patient_identifier)
