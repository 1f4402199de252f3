SELECT model_name, day,
    count(*) AS scored,
    sum(replied_us - dequeued_us)::BIGINT AS busy_us,
    count(*) FILTER (deadline_us <= dequeued_us) AS expired_queued,
    coalesce(sum(replied_us - dequeued_us) FILTER (deadline_us <= dequeued_us), 0)::BIGINT AS avoidable_us,
    count(*) FILTER (deadline_us > dequeued_us AND deadline_us <= replied_us) AS expired_scoring
FROM outcomes
WHERE admitted AND replied_us >= dequeued_us
GROUP BY ALL
