WITH known_then AS (
    SELECT request_id, min(epoch_us(p.replied_at)) AS then_us
    FROM unique_requests r JOIN replies p USING (request_id)
    WHERE epoch_us(p.logged_at) // 86400000000 <= epoch_us(r.logged_at) // 86400000000
    GROUP BY request_id
)
SELECT request_id, status, answer AS result,
    CASE
        WHEN NOT admitted THEN 'rejected'
        WHEN then_us >= submitted_us AND (timeout_ms = 0 OR then_us < deadline_us) THEN 'ok'
        WHEN timeout_ms <> 0 THEN 'timeout'
        ELSE 'pending'
    END AS first_status
FROM outcomes LEFT JOIN known_then USING (request_id)
