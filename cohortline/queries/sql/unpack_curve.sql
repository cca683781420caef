WITH latest AS (
    SELECT * FROM hazard_archive
    QUALIFY row_number() OVER (PARTITION BY patient_identifier ORDER BY saved_at DESC, curve_id DESC) = 1
)
SELECT patient_identifier, entry_no::INT AS entry_no, curve_id, months[entry_no] AS month,
       if(isnan(hazard[entry_no]), NULL, hazard[entry_no]) AS hazard
FROM (SELECT *, generate_subscripts(months, 1) AS entry_no FROM latest)
