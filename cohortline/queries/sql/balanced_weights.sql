SELECT line_no, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS weight FROM filter_labelled
