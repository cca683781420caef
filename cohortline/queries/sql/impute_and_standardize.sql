WITH measures AS (SELECT line_no, margin_dose, beam_on_time, volume_12gy, pci FROM cleaned_plans),
filled AS (
    SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), median(COLUMNS(* EXCLUDE (line_no))) OVER ())
    FROM measures
), scaled AS (
    SELECT line_no, COLUMNS(* EXCLUDE (line_no)) AS "\0_filled",
           (COLUMNS(* EXCLUDE (line_no)) - avg(COLUMNS(* EXCLUDE (line_no))) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (line_no))) OVER (), 0), 1) AS "\0_scaled"
    FROM filled
)
SELECT line_no, COLUMNS('^margin_dose_'), COLUMNS('^beam_on_time_'), COLUMNS('^volume_12gy_'), COLUMNS('^pci_')
FROM scaled
