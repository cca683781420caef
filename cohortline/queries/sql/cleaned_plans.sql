-- Plan rows, with every measure cleaned into a finite number or null.
SELECT line_no, exported_at, patient_identifier, gk_id, target_working_label,
       list_filter(
           [try_cast(regexp_replace(
               COLUMNS(* EXCLUDE (line_no, exported_at, patient_identifier, gk_id, target_working_label))::VARCHAR,
               '[^0-9eE+.-]', '', 'g') AS DOUBLE)],
           lambda number: isfinite(number))[1]
FROM raw_gkdetails
