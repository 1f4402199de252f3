WITH loads AS (
    SELECT run_id, coalesce(parallelism, cores) AS readers, reader_no, count(*) AS handled
    FROM replies JOIN runs USING (run_id)
    WHERE reader_no >= 0 AND reader_no < coalesce(parallelism, cores)
    GROUP BY ALL
)
SELECT run_id, readers,
    sum(handled)::BIGINT AS replies,
    (readers - count(*))::INTEGER AS idle_readers,
    first(reader_no ORDER BY handled DESC, reader_no) AS busiest_reader,
    max(handled) * readers / sum(handled) AS imbalance
FROM loads
GROUP BY run_id, readers
