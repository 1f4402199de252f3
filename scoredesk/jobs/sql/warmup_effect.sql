WITH numbered AS (
    SELECT least(row_number() OVER (PARTITION BY run_id ORDER BY dequeued_at, request_id), 51) AS serve_no,
        replied_us - dequeued_us AS scoring_us
    FROM outcomes
    WHERE admitted AND dequeued_at IS NOT NULL
),
medians AS (
    SELECT serve_no::INTEGER AS serve_no, count(*) AS n,
        list(scoring_us ORDER BY scoring_us)[(count(scoring_us) + 1) // 2] AS median_us
    FROM numbered
    WHERE scoring_us >= 0
    GROUP BY serve_no
)
SELECT *, median_us / (SELECT nullif(median_us, 0) FROM medians WHERE serve_no = 51) AS slowdown
FROM medians
