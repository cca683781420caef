SELECT patient_identifier, count(g.line_no) AS n_plans
FROM cohort_patients LEFT JOIN raw_gkdetails g USING (patient_identifier)
GROUP BY ALL
