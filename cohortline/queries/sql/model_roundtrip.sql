SELECT * FROM score_patient_risk
