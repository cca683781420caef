WITH cells AS (
    SELECT line_no, column_name, text, line_no IN (SELECT line_no FROM filter_labelled) AS trains
    FROM raw_individual
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (sex, primary_cancer, extracranial_disease_status))
), vocabulary AS (
    SELECT column_name, text,
           row_number() OVER (PARTITION BY column_name ORDER BY text) - 1 AS hot_index,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) = 1 AS is_mode,
           count(*) OVER (PARTITION BY column_name) AS width
    FROM cells
    WHERE trains AND text IS NOT NULL
    GROUP BY column_name, text
)
SELECT line_no, c.column_name, coalesce(c.text, m.text) AS category, v.hot_index::INT AS hot_index,
       coalesce(m.width, 0)::INT AS width
FROM cells c
LEFT JOIN vocabulary m ON m.column_name = c.column_name AND m.is_mode
LEFT JOIN vocabulary v ON v.column_name = c.column_name AND v.text = coalesce(c.text, m.text)
