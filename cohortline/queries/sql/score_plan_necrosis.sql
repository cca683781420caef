WITH plans AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM build_plans),
cells AS (
    SELECT row_no, feature, value
    FROM plans UNPIVOT (
        value FOR feature IN (COLUMNS(lambda name: NOT regexp_matches(name, '_no$|_id$|_identifier$|^label_'))))
)
SELECT line_no, patient_identifier, gk_id,
       1 / (1 + exp(-sum(slope * (coalesce(value, fill_value) - center)))) AS prob_rn_180d
FROM plans p
JOIN deployed_terms t ON model_name = 'rn_180d'
LEFT JOIN cells c ON c.row_no = p.row_no AND c.feature = t.feature
GROUP BY p.row_no, line_no, patient_identifier, gk_id
