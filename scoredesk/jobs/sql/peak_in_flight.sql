WITH steps AS (
    SELECT run_id, at_us, step FROM gauge_steps WHERE gauge = 'in_flight'
    UNION ALL
    SELECT NULL, at_us, step FROM gauge_steps WHERE gauge = 'in_flight'
    UNION ALL
    SELECT NULL, 0, 0
),
levels AS (
    SELECT run_id, at_us, sum(step) OVER (PARTITION BY run_id ORDER BY at_us) AS level FROM steps
)
SELECT run_id, level::BIGINT AS peak, CASE WHEN level > 0 THEN make_timestamptz(at_us) END AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY level DESC, at_us) = 1
