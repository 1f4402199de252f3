SELECT make_timestamptz(epoch_us(replied_at) // 3600000000 * 3600000000) AS hour_start, matched,
    count(*) AS n,
    sum(elapsed_us)::BIGINT AS total_us,
    avg(elapsed_us) AS mean_us,
    max(elapsed_us) AS max_us
FROM deliveries
GROUP BY ALL
