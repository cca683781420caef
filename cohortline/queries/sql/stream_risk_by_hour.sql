SELECT to_timestamp(floor(epoch(coalesce(sent_at, received_at)) / 3600) * 3600) AS hour_start, model_name,
       count(*) AS n_requests, count(*) FILTER (status = 'invalid') AS n_invalid,
       count(*) FILTER (status = 'no_model') AS n_no_model,
       avg(probability) AS mean_probability, max(probability) AS max_probability
FROM score_fixed_horizon JOIN (SELECT DISTINCT request_id, sent_at, received_at FROM risk_requests) USING (request_id)
GROUP BY ALL
