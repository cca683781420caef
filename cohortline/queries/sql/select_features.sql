WITH typed AS (
    SELECT r.* EXCLUDE (line_no, exported_at) REPLACE (
        c.age_diagnosis AS age_diagnosis, c.kps_at_gks AS kps_at_gks, c.total_fu_time AS total_fu_time,
        c.days_to_death_from_gk AS days_to_death_from_gk)
    FROM raw_individual r JOIN cleaned_records c USING (line_no)
), counted AS (
    SELECT *, unnest(['baseline', 'necrosis', 'survival']) AS profile,
           unnest([
               'label_|follow|fu|to_death|days_to_|outcome|mrn|_id|id_|identifier',
               'label_|to_death|days_to_|outcome|followup|fu_|censor|rn_any|mrn|id_|_id|identifier',
               'days_to_death|cause_of_death|follow_up|followup|_fu|label_|y_|oof|auc|subseq_|kps_last|rn_any_ever'
           ]) AS leaks
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM typed) UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*)))
)
SELECT profile, column_name, n_distinct,
       CASE WHEN regexp_matches(lower(column_name), leaks) THEN 'leak'
            WHEN column_name IN ('patient_identifier', 'age_diagnosis', 'kps_at_gks') THEN 'number'
            WHEN n_distinct <= 50 AND profile <> 'survival' THEN 'category'
            ELSE 'unused' END AS role
FROM counted
