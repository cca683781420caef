WITH records AS (SELECT * FROM build_patients JOIN balanced_weights USING (line_no)),
numbers AS (
    SELECT line_no, name, coalesce(x, median(x) OVER (PARTITION BY name)) AS filled
    FROM records UNPIVOT INCLUDE NULLS (x FOR name IN (age, kps_pre_gk))
), texts AS (
    SELECT line_no, name, text
    FROM records UNPIVOT INCLUDE NULLS (text FOR name IN (primary_histology, extracranial_disease))
), modes AS (
    SELECT name, first(text ORDER BY n DESC, text) AS commonest
    FROM (SELECT name, text, count(*) AS n FROM texts WHERE text IS NOT NULL GROUP BY ALL)
    GROUP BY name
    HAVING count(*) <= 50
), cells AS (
    SELECT line_no, name, name AS feature,
           (filled - avg(filled) OVER own) / coalesce(nullif(stddev_pop(filled) OVER own, 0), 1) AS value
    FROM numbers
    WHERE filled IS NOT NULL
    WINDOW own AS (PARTITION BY name)
    UNION ALL
    SELECT line_no, name, name || '=' || coalesce(text, commonest), 1 FROM texts JOIN modes USING (name)
)
SELECT line_no,
       (dense_rank() OVER (
           ORDER BY list_position(['age', 'kps_pre_gk', 'primary_histology', 'extracranial_disease'], name), feature
       ) - 1)::INT AS slot,
       feature, value, label, weight
FROM cells JOIN balanced_weights USING (line_no)
