SELECT * FROM build_patients_wide
