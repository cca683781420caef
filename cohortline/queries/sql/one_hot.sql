SELECT line_no, (first_slot + hot_index)::INT AS slot, column_name || '=' || category AS feature
FROM (
    SELECT *, sum(width) OVER (
        PARTITION BY line_no
        ORDER BY list_position(['sex', 'primary_cancer', 'extracranial_disease_status'], column_name)
    ) - width AS first_slot
    FROM encode_categories
)
WHERE hot_index IS NOT NULL
