SELECT line_no, label_os_180d, label_os_365d FROM labelled_records
