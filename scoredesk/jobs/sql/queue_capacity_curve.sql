WITH depths AS (
    SELECT arrival.request_id, arrival.run_id, count(ahead.request_id) AS depth
    FROM unique_requests arrival
    LEFT JOIN (SELECT * FROM unique_requests WHERE admitted) ahead
        ON ahead.run_id = arrival.run_id
        AND ahead.submitted_us < arrival.submitted_us
        AND coalesce(ahead.dequeued_us, 9223372036854775807) > arrival.submitted_us
    GROUP BY ALL
)
SELECT run_id, capacity, count(depth) AS arrivals,
    count(*) FILTER (depth >= capacity) AS found_full,
    found_full / nullif(arrivals, 0) AS full_share
FROM unnest([1, 3, 10, 30, 100, 300, 1000, 3000]) AS candidates(capacity) LEFT JOIN depths ON true
GROUP BY GROUPING SETS ((run_id, capacity), (capacity))
HAVING grouping(run_id) = 1 OR run_id IS NOT NULL
