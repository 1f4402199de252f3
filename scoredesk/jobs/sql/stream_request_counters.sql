SELECT model_name, make_timestamptz(submitted_us // 60000000 * 60000000) AS minute_start,
    count(*) FILTER (NOT is_late) AS requests,
    count(*) FILTER (NOT is_late AND NOT admitted) AS rejected,
    count(*) FILTER (is_late) AS late
FROM (SELECT *, epoch_us(logged_at) - submitted_us > 600000000 AS is_late FROM unique_requests)
GROUP BY ALL
