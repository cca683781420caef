WITH exported AS (
    SELECT exported_at, patient_identifier, NULL AS visited_session FROM raw_individual
    UNION ALL SELECT exported_at, patient_identifier, NULL FROM raw_gkdetails
    UNION ALL SELECT exported_at, NULL, gk_id FROM raw_timeseries
), fresh AS (SELECT * FROM exported WHERE exported_at = (SELECT max(exported_at) FROM exported)),
touched AS (
    SELECT patient_identifier FROM fresh
    UNION
    SELECT g.patient_identifier FROM raw_gkdetails g JOIN fresh ON visited_session = gk_id
)
SELECT c.*, t.patient_identifier IS NOT NULL AS refreshed
FROM score_survival_curves c LEFT JOIN touched t ON t.patient_identifier = c.patient_identifier
