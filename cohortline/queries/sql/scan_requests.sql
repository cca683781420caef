SELECT 'risk' AS request_kind, count(*) FILTER (valid) AS n_valid, count(*) FILTER (NOT valid) AS n_invalid
FROM scan_risk_requests
UNION ALL
SELECT 'curve', count(*) FILTER (valid), count(*) FILTER (NOT valid) FROM scan_curve_requests
