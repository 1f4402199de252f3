SELECT foo, count(*) AS estimate
FROM unique_requests
WHERE foo IS NOT NULL
GROUP BY foo
HAVING count(*) * 200 >= (SELECT count(foo) FROM unique_requests)
