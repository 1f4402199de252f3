WITH current_scores AS (
    SELECT request_id, version_id, score
    FROM version_scores
    WHERE deployed_at <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY deployed_at DESC, version_id DESC) = 1
)
SELECT request_id, day, version_id, score
FROM unique_requests LEFT JOIN current_scores USING (request_id)
WHERE admitted
