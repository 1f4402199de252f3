SELECT request_id, submitted_at, status, answer AS result,
    make_timestamptz(resolved_us) AS resolved_at, latency_us
FROM outcomes
