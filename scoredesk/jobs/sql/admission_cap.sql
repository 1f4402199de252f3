SELECT request_id, run_id,
    make_timestamptz(submitted_us // 60000000 * 60000000) AS window_start,
    row_number() OVER (PARTITION BY run_id, window_start ORDER BY submitted_at, request_id) <= 3000 AS accepted
FROM unique_requests
