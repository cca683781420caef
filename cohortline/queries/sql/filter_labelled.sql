SELECT line_no, patient_identifier, age, label_os_365d AS label FROM labelled_records WHERE label_os_365d IS NOT NULL
