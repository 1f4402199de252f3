SELECT run_id, minute_start,
    sum(queued) OVER so_far::BIGINT AS queued,
    sum(in_flight) OVER so_far::BIGINT AS in_flight
FROM (
    SELECT run_id, make_timestamptz(at_us // 60000000 * 60000000) AS minute_start,
        sum(CASE gauge WHEN 'queue' THEN step ELSE 0 END) AS queued,
        sum(CASE gauge WHEN 'in_flight' THEN step ELSE 0 END) AS in_flight
    FROM gauge_steps
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY run_id ORDER BY minute_start)
