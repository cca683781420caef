SELECT lookup_id, patient_id, month, hazard,
       product(1 - hazard) OVER (PARTITION BY lookup_id ORDER BY month) AS survival, 1 - survival AS cum_mortality
FROM (SELECT DISTINCT lookup_id, patient_id FROM curve_lookups)
JOIN served_hazards ON patient_identifier::VARCHAR = patient_id
