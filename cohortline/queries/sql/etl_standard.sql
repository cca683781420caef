WITH cells AS (
    SELECT 'events' AS table_name, *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM build_events)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patients' AS table_name, *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM build_patients)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'plans_enriched' AS table_name, *
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM build_plans)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(cell.text) AS n_filled,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (SELECT *, CASE WHEN cell.kind IN ('INTEGER', 'DOUBLE') THEN try_cast(cell.text AS DOUBLE) END AS number
      FROM cells)
GROUP BY ALL
