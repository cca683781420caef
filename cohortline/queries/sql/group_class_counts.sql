WITH patients AS (
    SELECT max(COLUMNS('^label_os_'))
    FROM labelled_records
    WHERE patient_identifier IS NOT NULL
    GROUP BY patient_identifier
)
SELECT label_name, count(*) FILTER (y = 1) AS pos_patients, count(*) FILTER (y = 0) AS neg_patients
FROM patients UNPIVOT INCLUDE NULLS (y FOR label_name IN (COLUMNS(*)))
GROUP BY ALL
