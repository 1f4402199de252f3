SELECT request_id, p.replied_at,
    CASE
        WHEN r.admitted IS NOT TRUE THEN 'unknown'
        WHEN delivery_no > 1 THEN 'duplicate'
        WHEN p.replied_at < r.submitted_at THEN 'early'
        WHEN epoch_us(p.replied_at) >= deadline_us THEN 'late'
    END AS reason,
    elapsed_us
FROM deliveries p LEFT JOIN unique_requests r USING (request_id)
WHERE reason IS NOT NULL
