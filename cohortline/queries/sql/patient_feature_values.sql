-- The known features of every stored patient and month, in long form.
SELECT patient_identifier, horizon_m AS month, feature, value
FROM (SELECT * FROM expand_person_period LEFT JOIN rollup_by_name USING (patient_identifier))
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (patient_identifier, horizon_m, y))))
