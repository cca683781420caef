-- Each patient's visit count and necrosis labels, by the visits' own days.
SELECT patient_identifier, count(*) AS n_visits,
       (max(ctcae_cns_necrosis) FILTER (time_from_gk_days BETWEEN 0 AND 180) >= 2)::INT AS label_rn_180d,
       (max(ctcae_cns_necrosis) FILTER (time_from_gk_days BETWEEN 0 AND 365) >= 2)::INT AS label_rn_365d,
       (max(ctcae_cns_necrosis) >= 2)::INT AS label_rn_any
FROM cleaned_visits
WHERE patient_identifier IS NOT NULL
GROUP BY patient_identifier
