SELECT request_id, result, replied_at, logged_at
FROM replies
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at, replied_at, result) = 1
