WITH plans AS (
    SELECT request_id, unnest(json_extract(content, '$[*]')) AS plan
    FROM curve_request_fields JOIN scan_curve_requests USING (request_id)
    WHERE valid AND name = 'plans'
), entries AS (
    SELECT request_id, name, json_type(content) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS is_number,
           try_cast(content ->> '$' AS DOUBLE) AS number
    FROM (SELECT request_id, unnest(json_keys(plan)) AS name, unnest(json_extract(plan, '$.*')) AS content FROM plans)
    WHERE json_type(content) <> 'NULL'
), totals AS (
    SELECT request_id, name, regexp_matches(lower(name), '^num_|^total_|_count$') AS adds_up,
           sum(number) AS total, avg(number) AS mean, max(number) AS most
    FROM entries
    GROUP BY request_id, name
    HAVING bool_and(is_number)
)
SELECT request_id, unnest([name || if(adds_up, '_sum', '_mean'), name || '_max']) AS feature,
       unnest([if(adds_up, total, mean), most]) AS value
FROM totals
