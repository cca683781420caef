SELECT DISTINCT request_id, s.model_name, received_at, status, probability
FROM score_fixed_horizon s JOIN risk_requests USING (request_id)
