SELECT patient_identifier, horizon_m, horizon_m::DOUBLE AS interval_months,
       CASE WHEN days_to_death_from_gk <= horizon_m * 30.4375 THEN 1
            WHEN total_fu_time >= horizon_m * 30.4375 THEN 0 END AS y,
       age, extracranial_disease, kps_pre_gk
FROM (SELECT *, unnest([3, 6, 9, 12, 15, 18, 21, 24]) AS horizon_m FROM cohort_patients)
