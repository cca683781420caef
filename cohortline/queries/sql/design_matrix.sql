WITH records AS (
    SELECT line_no, label_os_365d AS label, age, kps_pre_gk, primary_histology, extracranial_disease,
           r.* EXCLUDE (patient_identifier)
    FROM build_patients LEFT JOIN rollup_by_list r USING (patient_identifier)
    WHERE label_os_365d IS NOT NULL
), cells AS (
    SELECT line_no, feature, label, value, NULL AS category
    FROM records UNPIVOT INCLUDE NULLS (
        value FOR feature IN (COLUMNS(* EXCLUDE (line_no, label, primary_histology, extracranial_disease))))
    UNION ALL
    SELECT line_no, feature, label, NULL, category
    FROM records UNPIVOT INCLUDE NULLS (category FOR feature IN (primary_histology, extracranial_disease))
)
SELECT * FROM cells
WHERE feature IN (
    SELECT feature FROM cells
    GROUP BY feature
    HAVING (count(value) + count(category)) * 200 > count(*)
       AND (count(DISTINCT value) >= 2 OR count(DISTINCT category) BETWEEN 1 AND 50))
