SELECT g.line_no, g.patient_identifier, g.gk_id, margin_dose, v.line_no AS visit_line_no, num_gk_targets,
       volume_12gy_largest AS v12_cc_largest
FROM cleaned_plans g LEFT JOIN cleaned_visits v ON v.gk_id = g.gk_id
