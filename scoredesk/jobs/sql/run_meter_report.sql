SELECT run_id,
    count(status) AS requests,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status = 'timeout') AS timeouts,
    count(*) FILTER (status = 'pending') AS in_flight,
    count(*) FILTER (admitted AND dequeued_at IS NULL) AS queued,
    count(*) FILTER (is_match) AS matched,
    coalesce(sum(elapsed_us) FILTER (is_match), 0)::BIGINT AS matched_us,
    count(*) FILTER (NOT is_match) AS unmatched,
    coalesce(sum(elapsed_us) FILTER (NOT is_match), 0)::BIGINT AS unmatched_us
FROM (
    SELECT run_id, status, admitted, dequeued_at FROM outcomes
    UNION ALL BY NAME
    SELECT run_id, matched AS is_match, elapsed_us FROM deliveries
)
GROUP BY run_id
