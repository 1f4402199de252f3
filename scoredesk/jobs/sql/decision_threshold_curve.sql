WITH scored AS (
    SELECT model_name, result AS score, label
    FROM outcomes JOIN verdicts USING (request_id)
    WHERE label IN (0, 1) AND result BETWEEN 0 AND 1
),
counted AS (
    SELECT DISTINCT model_name, score AS threshold,
        count(*) FILTER (label = 1) OVER flagged AS true_pos,
        count(*) FILTER (label = 0) OVER flagged AS false_pos,
        count(*) FILTER (label = 1) OVER (PARTITION BY model_name) AS positives
    FROM scored
    WINDOW flagged AS (PARTITION BY model_name ORDER BY score DESC)
),
curve AS (
    SELECT model_name, threshold, true_pos, false_pos, positives - true_pos AS false_neg,
        true_pos / (true_pos + false_pos) AS precision,
        true_pos / nullif(positives, 0) AS recall,
        2 * true_pos / (2 * true_pos + false_pos + false_neg) AS f1
    FROM counted
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1 AS chosen
FROM curve
