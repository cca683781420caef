SELECT line_no, gk_id, total_vol_all_targets, total_vol_all_targets_ts FROM build_plans_wide
