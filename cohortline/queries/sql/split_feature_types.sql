SELECT column_name, n_distinct,
       CASE WHEN column_name IN ('age', 'kps_pre_gk') THEN 'number'
            WHEN column_name NOT IN ('primary_histology', 'extracranial_disease') THEN 'leak'
            WHEN n_distinct <= 50 THEN 'category'
            ELSE 'unused' END AS role
FROM (SELECT count(DISTINCT COLUMNS(* EXCLUDE (line_no))) FROM build_patients)
UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*)))
