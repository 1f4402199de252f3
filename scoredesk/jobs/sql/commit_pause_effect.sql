WITH schedules AS (
    SELECT run_id, epoch_us(started_at) AS started_us,
        regexp_extract(trigger_interval, '[0-9]+')::BIGINT * CASE
            WHEN trigger_interval ILIKE '%hour%' THEN 3600
            WHEN trigger_interval ILIKE '%minute%' THEN 60
            ELSE 1
        END AS interval_s
    FROM runs
    WHERE regexp_full_match(lower(trigger_interval), ' *[0-9]{1,6} +(second|minute|hour)s? *')
),
waits AS (
    SELECT interval_s, dequeued_us - submitted_us AS wait_us,
        (submitted_us - started_us) // (interval_s * 1000000) >= 1
            AND (submitted_us - started_us) % (interval_s * 1000000) < 100000 AS near_commit
    FROM unique_requests JOIN schedules USING (run_id)
    WHERE admitted AND dequeued_us >= submitted_us AND interval_s > 0
)
SELECT interval_s, near_commit, count(*) AS n, avg(wait_us) AS mean_wait_us,
    list(wait_us ORDER BY wait_us)[(count(wait_us) + 1) // 2] AS median_wait_us
FROM waits
GROUP BY interval_s, near_commit
