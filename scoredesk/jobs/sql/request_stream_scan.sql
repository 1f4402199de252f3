SELECT foo, amount, tenure_days, channel, request_id, submitted_at, admitted
FROM requests
