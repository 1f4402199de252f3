WITH served AS (
    SELECT run_id, submitted_at, dequeued_at
    FROM unique_requests
    WHERE admitted AND dequeued_at >= submitted_at
),
resumptions AS (
    SELECT run_id, dequeued_at AS resumed_at,
        lag(dequeued_at) OVER (PARTITION BY run_id ORDER BY dequeued_at) AS previous_at
    FROM (SELECT DISTINCT run_id, dequeued_at FROM served)
)
SELECT run_id, resumed_at,
    greatest(previous_at, min(submitted_at)) AS started_at,
    epoch_us(resumed_at) - epoch_us(started_at) AS stall_us,
    count(*) FILTER (submitted_at < resumed_at) AS waiting
FROM resumptions JOIN served USING (run_id)
WHERE dequeued_at >= resumed_at
GROUP BY run_id, resumed_at, previous_at
HAVING stall_us >= 500000
