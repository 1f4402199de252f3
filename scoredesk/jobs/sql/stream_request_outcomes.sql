SELECT request_id, status, answer AS result, latency_us
FROM outcomes
