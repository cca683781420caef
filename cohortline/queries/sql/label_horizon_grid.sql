SELECT line_no,
       CASE WHEN days_to_death_from_gk <= 91.3125 THEN 1 WHEN total_fu_time >= 91.3125 THEN 0 END AS y_3m,
       CASE WHEN days_to_death_from_gk <= 182.625 THEN 1 WHEN total_fu_time >= 182.625 THEN 0 END AS y_6m,
       CASE WHEN days_to_death_from_gk <= 273.9375 THEN 1 WHEN total_fu_time >= 273.9375 THEN 0 END AS y_9m,
       CASE WHEN days_to_death_from_gk <= 365.25 THEN 1 WHEN total_fu_time >= 365.25 THEN 0 END AS y_12m,
       CASE WHEN days_to_death_from_gk <= 456.5625 THEN 1 WHEN total_fu_time >= 456.5625 THEN 0 END AS y_15m,
       CASE WHEN days_to_death_from_gk <= 547.875 THEN 1 WHEN total_fu_time >= 547.875 THEN 0 END AS y_18m,
       CASE WHEN days_to_death_from_gk <= 639.1875 THEN 1 WHEN total_fu_time >= 639.1875 THEN 0 END AS y_21m,
       CASE WHEN days_to_death_from_gk <= 730.5 THEN 1 WHEN total_fu_time >= 730.5 THEN 0 END AS y_24m
FROM cleaned_records
