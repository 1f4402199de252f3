WITH observed AS (
    SELECT model_name,
        CASE WHEN day >= DATE '2025-03-06' THEN day END AS period,
        unnest(['foo_length', 'amount', 'tenure_days']) AS feature,
        unnest([length(foo), CASE WHEN NOT isnan(amount) THEN amount END, tenure_days]) AS value
    FROM unique_requests
),
cuts AS (
    SELECT model_name, feature, [sorted[(m * k + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (
        SELECT model_name, feature, list(value ORDER BY value) AS sorted, count(value) AS m
        FROM observed
        WHERE period IS NULL
        GROUP BY ALL
    )
),
binned AS (
    SELECT model_name, feature, period,
        list(CASE WHEN value IS NULL THEN 10 ELSE len([p FOR p IN points IF p < value]) END) AS bins
    FROM observed JOIN cuts USING (model_name, feature)
    GROUP BY model_name, feature, period
),
shares AS (
    SELECT model_name, feature, period, bin, len(bins) AS n,
        (len([b FOR b IN bins IF b = bin]) + 0.5) / (len(bins) + 5.5) AS share
    FROM (SELECT *, unnest(range(11)) AS bin FROM binned)
)
SELECT model_name, feature, later.period AS day, later.n,
    sum((later.share - baseline.share) * ln(later.share / baseline.share)) AS psi
FROM shares later JOIN shares baseline USING (model_name, feature, bin)
WHERE later.period IS NOT NULL AND baseline.period IS NULL
GROUP BY ALL
