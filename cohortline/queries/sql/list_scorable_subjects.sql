WITH judged AS (
    SELECT patient_identifier, coalesce(isfinite(hazard), false) AS scorable
    FROM cohort_patients LEFT JOIN (SELECT * FROM served_hazards WHERE month = 3) USING (patient_identifier)
)
SELECT row_number() OVER (ORDER BY patient_identifier)::INT AS place, patient_identifier::VARCHAR AS patient_id,
       scorable
FROM judged
WHERE scorable = (SELECT max(scorable) FROM judged)
QUALIFY place <= 200
