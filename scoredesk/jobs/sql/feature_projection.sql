SELECT foo, amount, tenure_days, channel, request_id
FROM unique_requests
