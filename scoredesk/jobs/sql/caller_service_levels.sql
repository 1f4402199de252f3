SELECT caller_id, day,
    count(*) AS requests,
    count(*) FILTER (status = 'ok') AS ok,
    count(*) FILTER (status = 'timeout') AS timeouts,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status = 'pending') AS pending,
    count(latency_us) / count(*) AS ok_share,
    list(latency_us ORDER BY latency_us)[(count(latency_us) * 95 + 99) // 100] AS p95_us
FROM outcomes
GROUP BY caller_id, day
