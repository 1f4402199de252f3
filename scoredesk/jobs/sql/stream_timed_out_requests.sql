SELECT request_id, caller_id, timeout_ms, make_timestamptz(deadline_us) AS deadline
FROM outcomes
WHERE status = 'timeout'
