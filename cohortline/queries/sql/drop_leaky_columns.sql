SELECT line_no, age, primary_histology, extracranial_disease, kps_pre_gk FROM build_patients
