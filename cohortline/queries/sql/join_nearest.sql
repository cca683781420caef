WITH closest AS (
    SELECT * FROM cleaned_visits
    WHERE time_from_gk_days IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_identifier ORDER BY abs(time_from_gk_days), time_from_gk_days, line_no) = 1
)
SELECT g.line_no, patient_identifier, v.line_no AS visit_line_no, time_from_gk_days AS visit_day, num_gk_targets,
       margin_dose_largest, target_volume_largest AS largest_target_volume_cc
FROM raw_gkdetails g LEFT JOIN closest v USING (patient_identifier)
