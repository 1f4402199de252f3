SELECT request_id, caller_id, timeout_ms, status, result, completed_at FROM completions
