-- Each patient's last visit up to day 0, else their first one after.
SELECT patient_identifier, line_no AS visit_line_no, time_from_gk_days AS visit_day, kps AS kps_pre_gk
FROM cleaned_visits
WHERE time_from_gk_days IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_identifier
    ORDER BY CASE WHEN time_from_gk_days <= 0 THEN time_from_gk_days END DESC NULLS LAST,
             CASE WHEN time_from_gk_days <= 0 THEN line_no END DESC NULLS LAST,
             time_from_gk_days, line_no) = 1
