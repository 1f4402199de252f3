SELECT model_name, make_timestamptz(submitted_us // 300000000 * 300000000) AS window_start,
    count(*) AS requests,
    count(*) FILTER (status = 'timeout') AS timeouts,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status IN ('timeout', 'rejected')) / count(*) AS failed_share
FROM outcomes
GROUP BY model_name, window_start
HAVING count(*) >= 10 AND failed_share >= 0.25
