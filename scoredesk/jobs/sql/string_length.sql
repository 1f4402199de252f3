SELECT request_id, length(foo)::INTEGER AS foo_length
FROM unique_requests
