SELECT *,
    sum(n) OVER (PARTITION BY hour_start ORDER BY upper_ms)::BIGINT AS cumulative_n,
    cumulative_n / sum(n) OVER (PARTITION BY hour_start) AS cumulative_share
FROM (
    SELECT make_timestamptz(submitted_us // 3600000000 * 3600000000) AS hour_start,
        list_min([1::BIGINT << k FOR k IN range(50) IF latency_us <= (1::BIGINT << k) * 1000]) AS upper_ms,
        count(*) AS n
    FROM outcomes
    WHERE status = 'ok'
    GROUP BY ALL
)
