SELECT model_name, day, count(*) AS n,
    list(latency_us ORDER BY latency_us)[(count(latency_us) + 1) // 2] AS p50_us,
    list(latency_us ORDER BY latency_us)[(count(latency_us) * 95 + 99) // 100] AS p95_us,
    list(latency_us ORDER BY latency_us)[(count(latency_us) * 99 + 99) // 100] AS p99_us,
    list(latency_us ORDER BY latency_us)[(count(latency_us) * 999 + 999) // 1000] AS p999_us,
    max(latency_us) AS max_us
FROM outcomes
WHERE status = 'ok'
GROUP BY model_name, day
