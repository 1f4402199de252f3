WITH RECURSIVE links AS (
    SELECT child.request_id, parent.request_id AS parent_id
    FROM unique_requests child
    JOIN unique_requests parent
        ON child.retry_of = parent.request_id AND parent.submitted_at < child.submitted_at
),
traced AS (
    SELECT request_id, request_id AS root_id, 1 AS attempt
    FROM unique_requests
    WHERE request_id NOT IN (SELECT request_id FROM links)
    UNION ALL
    SELECT links.request_id, root_id, attempt + 1
    FROM traced JOIN links ON links.parent_id = traced.request_id
)
SELECT request_id, root_id, attempt,
    count(*) OVER chain AS chain_size,
    bool_or(status = 'ok') OVER chain AS chain_ok
FROM traced JOIN outcomes USING (request_id)
WINDOW chain AS (PARTITION BY root_id)
