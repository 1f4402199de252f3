SELECT request_id, f.result, f.replied_at,
    count(*) AS deliveries,
    count(DISTINCT p.result) > 1 AS conflicting,
    max(p.replied_at) AS last_replied_at
FROM first_replies f JOIN replies p USING (request_id)
GROUP BY ALL
