SELECT line_no, coalesce(age, median(age) OVER ()) AS age_filled,
       coalesce(kps_pre_gk, median(kps_pre_gk) OVER ()) AS kps_pre_gk_filled
FROM build_patients
