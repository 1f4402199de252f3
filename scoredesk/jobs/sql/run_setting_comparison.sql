WITH settings AS (
    SELECT run_id, 'parallelism' AS setting, coalesce(parallelism, cores)::VARCHAR AS value FROM runs
    UNION
    SELECT run_id, 'trigger_interval', regexp_replace(trim(lower(trigger_interval), ' '), ' +', ' ', 'g')
    FROM runs
    UNION
    SELECT run_id, 'option:' || entry.name, entry.value
    FROM (SELECT run_id, unnest(options) AS entry FROM runs)
    WHERE entry.name IS NOT NULL AND entry.value IS NOT NULL
)
SELECT setting, value, count(DISTINCT run_id) AS runs, count(*) AS requests, count(latency_us) AS ok,
    list(latency_us ORDER BY latency_us)[(count(latency_us) + 1) // 2] AS p50_us,
    list(latency_us ORDER BY latency_us)[(count(latency_us) * 99 + 99) // 100] AS p99_us
FROM settings JOIN outcomes USING (run_id)
GROUP BY setting, value
