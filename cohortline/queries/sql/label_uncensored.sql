SELECT line_no,
       coalesce(days_to_death_from_gk <= 180, false)::INT AS label_os_180d,
       coalesce(days_to_death_from_gk <= 365, false)::INT AS label_os_365d,
       coalesce(days_to_death_from_gk > 0, false)::INT AS label_os_any
FROM cleaned_records
