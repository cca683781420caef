WITH counted AS (
    SELECT unnest(['label_rn_180d', 'label_rn_365d', 'label_rn_any']) AS label_name,
           unnest([count(nullif(label_rn_180d, 0)), count(nullif(label_rn_365d, 0)), count(nullif(label_rn_any, 0))])
               AS pos_patients,
           unnest([count(nullif(label_rn_180d, 1)), count(nullif(label_rn_365d, 1)), count(nullif(label_rn_any, 1))])
               AS neg_patients
    FROM label_event_windows
    WHERE patient_identifier IN (SELECT patient_identifier FROM raw_gkdetails)
), judged AS (SELECT *, pos_patients > 0 AND neg_patients > 0 AS usable FROM counted)
SELECT *, chosen AND pos_patients < 2 AS leak_warning
FROM (
    SELECT *, usable AND row_number() OVER (ORDER BY NOT usable, pos_patients < 2, label_name) = 1 AS chosen
    FROM judged
)
