SELECT request_id, replied_at,
    epoch_us(replied_at) - epoch_us(submitted_at) AS latency_us,
    trunc(latency_us / 1000)::BIGINT AS latency_ms
FROM replies
