SELECT make_timestamptz((epoch_us(replied_at) // 60000000 - minutes_back) * 60000000) AS window_start,
    count(*) AS n,
    sum(elapsed_us)::BIGINT AS total_us,
    avg(elapsed_us) AS mean_us,
    max(elapsed_us) AS max_us
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM deliveries)
GROUP BY ALL
