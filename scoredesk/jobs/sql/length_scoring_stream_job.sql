SELECT request_id, coalesce(length(foo), 0)::DOUBLE AS result, submitted_at
FROM unique_requests
WHERE admitted
