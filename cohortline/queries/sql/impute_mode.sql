SELECT line_no, column_name, category FROM encode_categories
