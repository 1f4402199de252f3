WITH terms AS (
    SELECT request_id, version_id, score,
        CASE WHEN isfinite(intercept) THEN intercept ELSE 0 END AS base,
        list_transform(
            [w_length * length(foo), w_amount * amount, w_tenure * tenure_days,
                list_sum(list_transform(channel_weights, lambda entry:
                    CASE WHEN entry.channel = r.channel AND isfinite(entry.weight) THEN entry.weight END))],
            lambda term: CASE WHEN isfinite(term) THEN term ELSE 0 END) AS adds
    FROM unique_requests r JOIN scores_in_force USING (request_id) JOIN model_versions USING (version_id)
),
orders AS (
    SELECT [a, b, c, d] AS sequence
    FROM range(1, 5) w(a), range(1, 5) x(b), range(1, 5) y(c), range(1, 5) z(d)
    WHERE len(list_distinct([a, b, c, d])) = 4
),
steps AS (
    SELECT request_id, sequence[place] AS feature,
        base + coalesce(list_sum(list_select(adds, sequence[1:place - 1])), 0) AS z,
        1 / (1 + exp(-(z + adds[feature]))) - 1 / (1 + exp(-z)) AS change
    FROM terms, orders, range(1, 5) places(place)
),
parts AS (
    SELECT request_id,
        avg(change) FILTER (feature = 1) AS from_foo, avg(change) FILTER (feature = 2) AS from_amount,
        avg(change) FILTER (feature = 3) AS from_tenure, avg(change) FILTER (feature = 4) AS from_channel
    FROM steps
    GROUP BY request_id
)
SELECT request_id, version_id, score, 1 / (1 + exp(-base)) AS base_score,
    from_foo, from_amount, from_tenure, from_channel
FROM unique_requests LEFT JOIN terms USING (request_id) LEFT JOIN parts USING (request_id)
WHERE admitted
