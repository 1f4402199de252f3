WITH calls AS (SELECT *, epoch_us(logged_at) AS logged_us FROM unique_requests),
answers AS (
    SELECT request_id, epoch_us(replied_at) AS replied_us, epoch_us(submitted_at) AS echoed_us,
        epoch_us(logged_at) AS seen_us
    FROM replies
),
-- A request is judged afresh at each reading that follows one of its moments.
turns AS (
    SELECT DISTINCT request_id, (at_us // 60000000 + 1) * 60000000 AS read_us
    FROM calls LEFT JOIN answers USING (request_id),
        unnest([logged_us, deadline_us, dequeued_us, seen_us]) AS moments(at_us)
    WHERE at_us IS NOT NULL
),
judged AS (
    SELECT request_id, read_us, admitted, dequeued_us, deadline_us, replied_us - echoed_us AS took_us,
        coalesce(admitted AND replied_us >= submitted_us
            AND (deadline_us IS NULL OR replied_us < deadline_us), false) AS answered
    FROM (
        SELECT c.*, t.read_us, a.replied_us, a.echoed_us
        FROM calls c JOIN turns t ON t.request_id = c.request_id AND c.logged_us < t.read_us
        LEFT JOIN answers a ON a.request_id = c.request_id AND a.seen_us < t.read_us
        QUALIFY row_number() OVER (
            PARTITION BY c.request_id, t.read_us ORDER BY a.replied_us, a.echoed_us) = 1
    )
),
spells AS (
    SELECT *, read_us AS from_us,
        lead(read_us, 1, 9223372036854775807) OVER (PARTITION BY request_id ORDER BY read_us) AS to_us
    FROM judged
),
readings AS (
    SELECT DISTINCT (at_us // 60000000 + 1) * 60000000 AS now_us
    FROM (SELECT unnest([logged_us, deadline_us]) AS at_us FROM calls UNION SELECT seen_us FROM answers)
    WHERE at_us IS NOT NULL
),
request_meters AS (
    SELECT now_us, count(request_id) AS n, count(*) FILTER (NOT admitted) AS rejected,
        count(*) FILTER (NOT answered AND deadline_us < now_us) AS timeouts,
        count(*) FILTER (admitted AND NOT answered AND coalesce(deadline_us >= now_us, true))
            AS in_flight,
        count(*) FILTER (admitted AND coalesce(dequeued_us >= now_us, true)) AS queued,
        count(*) FILTER (answered) AS matched,
        coalesce(sum(took_us) FILTER (answered), 0)::BIGINT AS matched_us
    FROM readings LEFT JOIN spells ON from_us <= now_us AND now_us < to_us
    GROUP BY now_us
),
reply_meters AS (
    SELECT now_us, count(seen_us) AS delivered, coalesce(sum(replied_us - echoed_us), 0) AS total_us
    FROM readings LEFT JOIN answers ON seen_us < now_us
    GROUP BY now_us
)
SELECT make_timestamptz(now_us) AS read_at, n AS requests, rejected, timeouts, in_flight, queued,
    matched, matched_us, delivered - matched AS unmatched,
    (total_us - matched_us)::BIGINT AS unmatched_us
FROM request_meters JOIN reply_meters USING (now_us)
