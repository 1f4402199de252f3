SELECT version_id, count(*) AS n,
    avg(result) AS mean_live,
    avg(score) AS mean_shadow,
    avg(abs(result - score)) AS mean_abs_diff,
    count(*) FILTER ((result >= 0.5) <> (score >= 0.5)) AS disagreements
FROM outcomes JOIN scores_in_force USING (request_id)
WHERE admitted AND result BETWEEN 0 AND 1
GROUP BY version_id
