SELECT make_timestamptz(replied_us // 3600000000 * 3600000000) AS hour_start,
    count(*) FILTER (result >= 0.5 AND label = 1) AS true_pos,
    count(*) FILTER (result >= 0.5 AND label = 0) AS false_pos,
    count(*) FILTER (result < 0.5 AND label = 1) AS false_neg,
    count(*) FILTER (result < 0.5 AND label = 0) AS true_neg
FROM first_replies JOIN verdicts USING (request_id)
WHERE result BETWEEN 0 AND 1 AND label IN (0, 1)
GROUP BY ALL
