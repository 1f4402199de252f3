WITH hours AS (
    SELECT model_name,
        unnest(generate_series(min(submitted_us) // 3600000000, max(submitted_us) // 3600000000)) AS hour_no
    FROM outcomes
    GROUP BY model_name
),
recent AS (
    SELECT h.model_name, hour_no, status, hour_no - submitted_us // 3600000000 AS hours_ago
    FROM hours h
    LEFT JOIN outcomes o
        ON o.model_name = h.model_name AND submitted_us // 3600000000 BETWEEN hour_no - 23 AND hour_no
)
SELECT model_name, make_timestamptz(hour_no * 3600000000) AS hour_start,
    count(*) FILTER (hours_ago = 0) AS requests,
    count(*) FILTER (status <> 'ok' AND hours_ago = 0) AS bad,
    100 * count(*) FILTER (status <> 'ok' AND hours_ago < 1)
        / nullif(count(*) FILTER (hours_ago < 1), 0) AS burn_1h,
    100 * count(*) FILTER (status <> 'ok' AND hours_ago < 6)
        / nullif(count(*) FILTER (hours_ago < 6), 0) AS burn_6h,
    100 * count(*) FILTER (status <> 'ok' AND hours_ago < 24)
        / nullif(count(*) FILTER (hours_ago < 24), 0) AS burn_24h
FROM recent
GROUP BY model_name, hour_no
