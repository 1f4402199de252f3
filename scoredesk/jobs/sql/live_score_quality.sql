WITH graded AS (
    SELECT model_name, day, result, label
    FROM outcomes JOIN verdicts USING (request_id)
    WHERE status = 'ok' AND result BETWEEN 0 AND 1 AND label IN (0, 1)
),
areas AS (
    SELECT model_name, day, avg((sign(bad.result - good.result) + 1) / 2) AS auc
    FROM graded bad JOIN graded good USING (model_name, day)
    WHERE bad.label = 1 AND good.label = 0
    GROUP BY ALL
)
SELECT model_name, day, count(*) AS n, sum(label)::BIGINT AS positives, auc,
    avg((result - label) ** 2) AS brier
FROM graded LEFT JOIN areas USING (model_name, day)
GROUP BY ALL
