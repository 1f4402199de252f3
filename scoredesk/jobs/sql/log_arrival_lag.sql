WITH lags AS (
    SELECT 'requests' AS log_name, epoch_us(logged_at) - submitted_us AS lag_us FROM unique_requests
    UNION ALL
    SELECT 'replies', epoch_us(logged_at) - epoch_us(replied_at) FROM replies
),
allowances AS (
    SELECT log_name, unnest([10, 60, 600, 3600, 86400]) AS allowance_s
    FROM (VALUES ('requests'), ('replies')) logs (log_name)
)
SELECT log_name, allowance_s,
    count(lag_us) AS total,
    count(*) FILTER (lag_us > allowance_s::BIGINT * 1000000) AS beyond,
    beyond / nullif(total, 0) AS beyond_share
FROM allowances LEFT JOIN lags USING (log_name)
GROUP BY log_name, allowance_s
