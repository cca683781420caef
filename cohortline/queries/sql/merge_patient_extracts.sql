SELECT patient_identifier, * EXCLUDE (patient_identifier)
FROM labelled_records
WHERE patient_identifier IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY patient_identifier)
