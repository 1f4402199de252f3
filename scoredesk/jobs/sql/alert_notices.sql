WITH windowed AS (
    SELECT *, submitted_us // 300000000 * 300000000 AS window_us, epoch_us(logged_at) AS logged_us
    FROM unique_requests
),
logged_replies AS (
    SELECT DISTINCT request_id, epoch_us(replied_at) AS replied_us, epoch_us(logged_at) AS seen_us
    FROM replies
),
checks AS (
    SELECT DISTINCT model_name, window_us, (at_us // 60000000 + 1) * 60000000 AS check_us
    FROM windowed LEFT JOIN logged_replies USING (request_id),
        unnest([logged_us, deadline_us, seen_us]) AS moments(at_us)
    WHERE at_us IS NOT NULL
),
judged AS (
    SELECT model_name, window_us, check_us, request_id, admitted, submitted_us, deadline_us,
        min(replied_us) FILTER (seen_us < check_us) AS first_us
    FROM windowed JOIN checks USING (model_name, window_us) LEFT JOIN logged_replies USING (request_id)
    WHERE logged_us < check_us
    GROUP BY ALL
),
counted AS (
    SELECT model_name, window_us, check_us, count(*) AS n,
        count(*) FILTER (deadline_us < check_us
            AND NOT coalesce(first_us >= submitted_us AND first_us < deadline_us, false)) AS timeouts,
        count(*) FILTER (NOT admitted) AS rejected,
        n >= 10 AND 4 * (timeouts + rejected) >= n AS alerting
    FROM judged
    GROUP BY model_name, window_us, check_us
),
changes AS (
    SELECT * FROM counted
    QUALIFY alerting <> lag(alerting, 1, false) OVER (PARTITION BY model_name, window_us ORDER BY check_us)
)
SELECT model_name, make_timestamptz(window_us) AS window_start,
    (row_number() OVER (PARTITION BY model_name, window_us ORDER BY check_us))::INTEGER AS notice_no,
    CASE WHEN alerting THEN 'raised' ELSE 'withdrawn' END AS kind,
    make_timestamptz(check_us) AS checked_at, n AS requests, timeouts, rejected
FROM changes
