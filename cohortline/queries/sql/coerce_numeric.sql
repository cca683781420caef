WITH strict AS (
    SELECT line_no,
           list_filter(
               [try_cast(regexp_extract(
                   COLUMNS(['age_diagnosis', 'total_fu_time', 'days_to_death_from_gk']),
                   '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)],
               lambda number: isfinite(number))[1]
    FROM raw_individual
)
SELECT s.*,
       (s.age_diagnosis IS NULL AND c.age_diagnosis IS NOT NULL)
       OR (s.total_fu_time IS NULL AND c.total_fu_time IS NOT NULL)
       OR (s.days_to_death_from_gk IS NULL AND c.days_to_death_from_gk IS NOT NULL) AS differs
FROM strict s JOIN cleaned_records c USING (line_no)
