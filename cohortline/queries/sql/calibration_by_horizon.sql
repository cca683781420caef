SELECT horizon_m, least(floor(10 * p), 9)::INT AS band, count(*) AS n_patients, sum(y)::BIGINT AS n_deaths,
       avg(y) AS observed, avg(p) AS predicted, avg((p - y) ^ 2) AS brier
FROM expand_person_period
JOIN (SELECT patient_identifier, month AS horizon_m, round(cum_mortality, 9) AS p FROM score_survival_curves)
    USING (patient_identifier, horizon_m)
WHERE y IS NOT NULL
GROUP BY ALL
