WITH matched AS (
    SELECT 'plans_to_visits' AS link, gk_id AS id,
           (SELECT count(*) FROM raw_timeseries r WHERE r.gk_id = l.gk_id) AS matches
    FROM raw_gkdetails l
    UNION ALL
    SELECT 'plans_to_patients', patient_identifier,
           (SELECT count(*) FROM raw_individual r WHERE r.patient_identifier = l.patient_identifier)
    FROM raw_gkdetails l
    UNION ALL
    SELECT 'visits_to_patients', patient_identifier,
           (SELECT count(*) FROM raw_individual r WHERE r.patient_identifier = l.patient_identifier)
    FROM raw_timeseries l
)
SELECT link, count(*) AS n_rows, count(*) - count(id) AS n_null_key, count(id) FILTER (matches = 0) AS n_unmatched,
       count(*) FILTER (matches > 1) AS n_multiplied, sum(greatest(matches, 1))::BIGINT AS n_result
FROM matched
GROUP BY link
