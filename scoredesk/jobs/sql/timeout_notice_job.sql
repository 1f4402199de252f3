SELECT request_id, caller_id, timeout_ms, completed_at AS noticed_at
FROM completions
WHERE status = 'timeout'
