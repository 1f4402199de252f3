WITH marked AS (
    SELECT caller_id, submitted_at, admitted,
        coalesce(submitted_us - lag(submitted_us) OVER timeline >= 5000000, true) AS opens
    FROM unique_requests
    WHERE caller_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY caller_id ORDER BY submitted_at)
)
SELECT caller_id,
    min(submitted_at) AS started_at,
    max(submitted_at) AS ended_at,
    count(*) AS requests,
    count(*) FILTER (NOT admitted) AS rejected
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY caller_id ORDER BY submitted_at) AS burst_no
    FROM marked
)
GROUP BY caller_id, burst_no
