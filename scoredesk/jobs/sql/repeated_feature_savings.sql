SELECT model_name, day,
    count(*) AS requests,
    count(*) FILTER (gap_us <= 600000000) AS repeats,
    repeats / count(*) AS repeat_share
FROM (
    SELECT model_name, day,
        submitted_us - lag(submitted_us) OVER (
            PARTITION BY model_name, foo ORDER BY submitted_at, request_id
        ) AS gap_us
    FROM unique_requests
    WHERE admitted AND foo IS NOT NULL
)
GROUP BY model_name, day
