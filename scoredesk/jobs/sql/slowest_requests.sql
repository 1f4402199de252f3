SELECT model_name, day,
    row_number() OVER (
        PARTITION BY model_name, day ORDER BY replied_us - submitted_us DESC, request_id
    )::INTEGER AS place,
    request_id, run_id,
    replied_us - submitted_us AS latency_us,
    dequeued_us - submitted_us AS wait_us,
    coalesce(replied_us >= deadline_us, false) AS timed_out
FROM outcomes
WHERE admitted AND replied_us >= submitted_us
QUALIFY place <= 20
