SELECT arrival.request_id, arrival.run_id, count(ahead.request_id) AS depth
FROM unique_requests arrival
LEFT JOIN (SELECT * FROM unique_requests WHERE admitted) ahead
    ON ahead.run_id = arrival.run_id
    AND ahead.submitted_us < arrival.submitted_us
    AND coalesce(ahead.dequeued_us, 9223372036854775807) > arrival.submitted_us
GROUP BY ALL
