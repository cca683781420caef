SELECT 'parquet' AS source_format, line_no, patient_identifier, age_diagnosis, primary_cancer, comorbidity
FROM raw_individual
UNION ALL
SELECT 'csv', line_no, patient_identifier,
       list_filter(
           [COLUMNS(['age_diagnosis', 'primary_cancer', 'comorbidity'])],
           lambda cell: cell NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'))[1]
FROM raw_individual
