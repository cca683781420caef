WITH labelled AS (
    SELECT patient_identifier, unnest(['label_os_180d', 'label_os_365d', 'label_os_any']) AS label,
           unnest([6, 12, 24]) AS month, unnest([label_os_180d, label_os_365d, label_os_any]) AS y
    FROM cohort_patients
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM labelled JOIN score_survival_curves USING (patient_identifier, month)
    WINDOW rising AS (PARTITION BY label ORDER BY round(cum_mortality, 9))
)
SELECT label, month AS months,
       (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc, count(*) AS n
FROM ranked
GROUP BY ALL
