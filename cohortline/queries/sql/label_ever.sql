SELECT line_no, label_os_any FROM labelled_records
