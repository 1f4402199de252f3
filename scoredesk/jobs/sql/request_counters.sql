SELECT make_timestamptz(epoch_us(submitted_at) // 3600000000 * 3600000000) AS hour_start,
    count(*) FILTER (status <> 'unmatched') AS requests,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status = 'timeout') AS timeouts,
    count(*) FILTER (status = 'unmatched') AS unmatched
FROM (
    SELECT submitted_at, status FROM outcomes
    UNION ALL
    SELECT submitted_at, 'unmatched' FROM deliveries WHERE NOT matched
)
GROUP BY ALL
