WITH refusals AS (
    SELECT run_id, submitted_at,
        coalesce(submitted_us - lag(submitted_us) OVER timeline > 10000000, true) AS opens
    FROM unique_requests
    WHERE NOT admitted
    WINDOW timeline AS (PARTITION BY run_id ORDER BY submitted_at)
),
episodes AS (
    SELECT run_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS rejected
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY submitted_at) AS episode_no
        FROM refusals
    )
    GROUP BY run_id, episode_no
),
by_caller AS (
    SELECT run_id, started_at, ended_at, rejected, caller_id, count(*) AS calls
    FROM episodes JOIN unique_requests USING (run_id)
    WHERE submitted_at BETWEEN started_at AND ended_at
    GROUP BY ALL
)
SELECT run_id, started_at, ended_at, rejected,
    sum(calls)::BIGINT AS requests,
    count(caller_id) AS callers,
    first(caller_id ORDER BY calls DESC, caller_id) FILTER (caller_id IS NOT NULL) AS top_caller_id
FROM by_caller
GROUP BY ALL
