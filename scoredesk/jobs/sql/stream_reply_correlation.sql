SELECT request_id, caller_id, result, latency_us
FROM outcomes
WHERE status = 'ok'
