WITH ends AS (
    SELECT run_id,
        lead(started_at) OVER (PARTITION BY host ORDER BY started_at, run_id) AS next_start,
        coalesce(stopped_at, next_start) AS ended_at,
        epoch_us(next_start) - epoch_us(stopped_at) AS downtime_us
    FROM runs
),
cut_off AS (
    SELECT run_id, timeout_ms, dequeued_at IS NULL OR dequeued_at > ended_at AS was_queued
    FROM outcomes JOIN ends USING (run_id)
    WHERE admitted AND submitted_at <= ended_at
        AND (replied_at IS NULL OR replied_at > ended_at)
        AND (timeout_ms = 0 OR deadline_us > epoch_us(ended_at))
)
SELECT run_id, ended_at,
    count(*) FILTER (was_queued) AS lost_queued,
    count(*) FILTER (NOT was_queued) AS lost_scoring,
    count(*) FILTER (timeout_ms = 0) AS without_deadline,
    downtime_us
FROM ends LEFT JOIN cut_off USING (run_id)
WHERE ended_at IS NOT NULL
GROUP BY ALL
