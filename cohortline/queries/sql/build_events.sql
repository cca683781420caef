SELECT line_no, patient_identifier, visit_class, time_from_gk_days, ctcae_cns_necrosis, kps FROM cleaned_visits
