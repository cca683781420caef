-- Patient records, with every measure cleaned into a finite number or null.
SELECT line_no, exported_at, patient_identifier, primary_cancer,
       extracranial_disease_status AS extracranial_text,
       list_filter(
           [try_cast(regexp_replace(
               COLUMNS(* EXCLUDE (line_no, exported_at, patient_identifier, primary_cancer, comorbidity))::VARCHAR,
               '[^0-9eE+.-]', '', 'g') AS DOUBLE)],
           lambda number: isfinite(number))[1]
FROM raw_individual
