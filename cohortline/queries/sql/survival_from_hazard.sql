WITH entries AS (
    SELECT curve_id, entry_no::INT AS entry_no, months[entry_no] AS month,
           CASE WHEN hazard[entry_no] BETWEEN 0 AND 1 AND NOT isnan(hazard[entry_no])
                THEN hazard[entry_no] END AS hazard
    FROM (SELECT *, generate_subscripts(months, 1) AS entry_no FROM hazard_archive)
)
SELECT *, CASE WHEN bool_and(hazard IS NOT NULL) OVER so_far THEN product(1 - hazard) OVER so_far END AS survival,
       1 - survival AS cum_mortality
FROM entries
WHERE month IS NOT NULL
WINDOW so_far AS (PARTITION BY curve_id ORDER BY month, entry_no)
