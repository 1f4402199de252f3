SELECT request_id, caller_id, result, replied_us - submitted_us AS latency_us
FROM (
    SELECT request_id, caller_id, submitted_us, deadline_us, result, epoch_us(replied_at) AS replied_us
    FROM unique_requests JOIN replies USING (request_id)
    WHERE admitted AND replied_us // 3600000000 >= submitted_us // 3600000000 - 1
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result) = 1
)
WHERE replied_us - submitted_us BETWEEN 0 AND 3600000000 AND coalesce(replied_us < deadline_us, true)
