SELECT line_no, piv_cc FROM project_rename
