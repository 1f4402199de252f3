SELECT request_id, submitted_at, timeout_ms, make_timestamptz(deadline_us) AS deadline
FROM unique_requests
