WITH accepted AS (
    SELECT request_id,
           coalesce(max(text) FILTER (name = 'patient_identifier'), 'new_patient') AS patient_id,
           max(number) FILTER (name = 'age') AS age,
           max(number) FILTER (name = 'primary_histology') AS primary_histology,
           max(number) FILTER (name = 'extracranial_disease') AS extracranial_disease,
           max(number) FILTER (name = 'kps_pre_gk') AS kps_pre_gk,
           max(number) FILTER (name = 'total_fu_time') AS total_fu_time,
           coalesce(max(json_array_length(content)) FILTER (name = 'plans'), 0)::INT AS n_plans
    FROM curve_request_fields
    GROUP BY request_id
    HAVING bool_and(CASE
        WHEN name = 'patient_identifier' THEN kind = 'VARCHAR'
        WHEN name = 'plans' THEN kind = 'ARRAY' AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
        WHEN name IN ('age', 'primary_histology', 'extracranial_disease', 'kps_pre_gk', 'total_fu_time')
            THEN kind = 'NULL' OR number IS NOT NULL
        ELSE true END)
)
SELECT request_id, patient_id IS NOT NULL AS valid, * EXCLUDE (request_id)
FROM (SELECT DISTINCT request_id FROM curve_requests) LEFT JOIN accepted USING (request_id)
