SELECT request_id, version_id, score
FROM unique_requests LEFT JOIN scores_in_force USING (request_id)
WHERE admitted
