WITH asked AS (
    SELECT * FROM unique_requests LEFT JOIN runs USING (run_id)
),
answered AS (
    SELECT p.replied_at, r.admitted, r.dequeued_at,
        p.submitted_at <> r.submitted_at OR p.run_id <> r.run_id AS echo_differs
    FROM replies p LEFT JOIN unique_requests r USING (request_id)
)
SELECT 'repeated_request' AS check_name, count(*) AS checked,
    count(*) - count(DISTINCT request_id) AS violations
FROM requests
UNION ALL
SELECT 'dequeued_before_submit', count(*), count(*) FILTER (dequeued_at < submitted_at) FROM asked
UNION ALL
SELECT 'outside_run', count(*),
    count(*) FILTER (host IS NULL OR submitted_at < started_at OR submitted_at > stopped_at)
FROM asked
UNION ALL
SELECT 'unknown_retry_parent', count(*),
    count(*) FILTER (retry_of NOT IN (SELECT request_id FROM requests))
FROM asked
UNION ALL
SELECT 'reply_without_request', count(*), count(*) FILTER (admitted IS NULL) FROM answered
UNION ALL
SELECT 'reply_to_rejected', count(*), count(*) FILTER (NOT admitted) FROM answered
UNION ALL
SELECT 'reply_before_dequeue', count(*), count(*) FILTER (replied_at < dequeued_at) FROM answered
UNION ALL
SELECT 'echo_mismatch', count(*), count(*) FILTER (echo_differs) FROM answered
UNION ALL
SELECT 'conflicting_results', count(*), count(*) FILTER (results > 1)
FROM (SELECT count(DISTINCT result) AS results FROM replies GROUP BY request_id)
