SELECT request_id, result, submitted_at, 'logged' AS origin
FROM replies
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result, submitted_at) = 1
UNION ALL
SELECT request_id, coalesce(length(foo), 0)::DOUBLE, submitted_at, 'replayed'
FROM unique_requests
WHERE admitted AND request_id NOT IN (SELECT request_id FROM replies)
