SELECT model_name, size_class, count(*) AS n,
    avg(wait_us) AS mean_wait_us,
    avg(scoring_us) AS mean_scoring_us,
    list(wait_us ORDER BY wait_us)[(count(wait_us) * 95 + 99) // 100] AS p95_wait_us,
    list(scoring_us ORDER BY scoring_us)[(count(scoring_us) * 95 + 99) // 100] AS p95_scoring_us
FROM (
    SELECT model_name,
        CASE WHEN length(foo) > 0 THEN length(length(foo)::VARCHAR) ELSE 0 END::INTEGER AS size_class,
        dequeued_us - submitted_us AS wait_us,
        replied_us - dequeued_us AS scoring_us
    FROM outcomes
    WHERE admitted AND submitted_us <= dequeued_us AND dequeued_us <= replied_us
)
GROUP BY model_name, size_class
