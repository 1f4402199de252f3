SELECT gauge, second_start, sum(change) OVER (PARTITION BY gauge ORDER BY second_start)::BIGINT AS level
FROM (
    SELECT gauge, make_timestamptz(at_us // 1000000 * 1000000) AS second_start, sum(step) AS change
    FROM gauge_steps
    GROUP BY ALL
)
