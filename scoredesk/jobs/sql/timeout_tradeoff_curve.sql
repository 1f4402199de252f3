SELECT *,
    served / admitted AS served_share,
    candidate_ms IS NOT DISTINCT FROM
        min(candidate_ms) FILTER (served * 100 >= admitted * 95) OVER (PARTITION BY model_name)
        AS recommended
FROM (
    SELECT model_name, candidate_ms,
        count(*) AS admitted,
        count(*) FILTER (replied_us - submitted_us BETWEEN 0 AND candidate_ms * 1000 - 1) AS served
    FROM (
        SELECT *, unnest([5, 10, 20, 40, 100, 250, 1000, 5000, 30000]) AS candidate_ms
        FROM outcomes
        WHERE admitted
    )
    GROUP BY model_name, candidate_ms
)
