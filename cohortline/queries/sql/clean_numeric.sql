SELECT line_no, days_after_initial_gk, target_volume, margin_dose, percent_isodose, max_dose, beam_on_time, volume_12gy
FROM cleaned_plans
