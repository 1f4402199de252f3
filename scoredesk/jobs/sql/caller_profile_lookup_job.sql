WITH wanted AS (
    SELECT DISTINCT caller_id, day AS profile_day, epoch_us(day::TIMESTAMP) AS start_us
    FROM unique_requests
    WHERE admitted
),
labels AS (
    SELECT request_id, start_us, label
    FROM feedback JOIN (SELECT DISTINCT start_us FROM wanted) ON epoch_us(labeled_at) < start_us
    QUALIFY row_number() OVER (
        PARTITION BY request_id, start_us ORDER BY labeled_at DESC, feedback_id DESC) = 1
),
profiles AS (
    SELECT caller_id, profile_day AS day, count(*) AS calls,
        avg(amount) FILTER (isfinite(amount)) AS mean_amount, max(submitted_at) AS last_call_at,
        count(*) FILTER (label IN (0, 1)) AS labelled, count(*) FILTER (label = 1) AS positives
    FROM wanted JOIN unique_requests USING (caller_id) LEFT JOIN labels USING (request_id, start_us)
    WHERE submitted_us < start_us AND epoch_us(logged_at) < start_us
    GROUP BY caller_id, profile_day
)
SELECT request_id, caller_id, day, coalesce(calls, 0) AS calls, mean_amount, last_call_at,
    coalesce(labelled, 0) AS labelled, coalesce(positives, 0) AS positives
FROM unique_requests LEFT JOIN profiles USING (caller_id, day)
WHERE admitted
