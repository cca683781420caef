SELECT patient_identifier,
       if(dated, label_rn_180d, label_rn_any) AS label_rn_180d,
       if(dated, label_rn_365d, label_rn_any) AS label_rn_365d,
       label_rn_any
FROM (SELECT *, (SELECT count(time_from_gk_days) > 0 FROM cleaned_visits) AS dated FROM visit_labels)
