-- Terms that the definitions share. Names that end in _us are microseconds since the epoch.
WITH unique_requests AS (
    SELECT DISTINCT *,
        epoch_us(submitted_at) AS submitted_us,
        epoch_us(dequeued_at) AS dequeued_us,
        CASE WHEN admitted AND timeout_ms <> 0
            THEN epoch_us(submitted_at) + timeout_ms::BIGINT * 1000 END AS deadline_us,
        make_timestamp(epoch_us(submitted_at))::DATE AS day
    FROM requests
),
first_replies AS (
    SELECT request_id, result, replied_at, epoch_us(replied_at) AS replied_us
    FROM replies
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result) = 1
),
outcomes AS (
    SELECT *,
        CASE
            WHEN NOT admitted THEN 'rejected'
            WHEN replied_us >= submitted_us AND (timeout_ms = 0 OR replied_us < deadline_us) THEN 'ok'
            WHEN timeout_ms <> 0 THEN 'timeout'
            ELSE 'pending'
        END AS status,
        CASE WHEN status = 'ok' THEN result END AS answer,
        CASE WHEN status = 'ok' THEN replied_us - submitted_us END AS latency_us,
        CASE status
            WHEN 'rejected' THEN submitted_us WHEN 'ok' THEN replied_us WHEN 'timeout' THEN deadline_us
        END AS resolved_us
    FROM unique_requests LEFT JOIN first_replies USING (request_id)
),
deliveries AS (
    SELECT p.*,
        epoch_us(p.replied_at) - epoch_us(p.submitted_at) AS elapsed_us,
        row_number() OVER (
            PARTITION BY request_id ORDER BY p.replied_at, p.submitted_at, p.run_id
        ) AS delivery_no,
        coalesce(o.status = 'ok', false) AND delivery_no = 1 AS matched
    FROM replies p LEFT JOIN outcomes o USING (request_id)
),
completions AS (
    SELECT c.request_id, c.caller_id, c.timeout_ms, p.result,
        CASE WHEN NOT admitted THEN 'rejected' WHEN p.request_id IS NULL THEN 'timeout' ELSE 'ok' END
            AS status,
        greatest(c.logged_at, coalesce(p.logged_at, make_timestamptz(deadline_us + 600000000)))
            AS completed_at
    FROM unique_requests c
    LEFT JOIN (
        SELECT r.*
        FROM replies r JOIN unique_requests USING (request_id)
        WHERE admitted AND epoch_us(replied_at) >= submitted_us AND (timeout_ms = 0
            OR epoch_us(replied_at) < deadline_us AND epoch_us(r.logged_at) < deadline_us + 600000000)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY r.logged_at, replied_at, result) = 1
    ) p ON p.request_id = c.request_id
    WHERE status <> 'timeout' OR c.timeout_ms <> 0
),
gauge_steps AS (
    SELECT run_id, 'queue' AS gauge, submitted_us AS at_us, 1 AS step FROM outcomes WHERE admitted
    UNION ALL
    SELECT run_id, 'in_flight', submitted_us, 1 FROM outcomes WHERE admitted
    UNION ALL
    SELECT run_id, 'queue', greatest(submitted_us, dequeued_us), -1
    FROM outcomes WHERE admitted AND dequeued_us IS NOT NULL
    UNION ALL
    SELECT run_id, 'in_flight', greatest(submitted_us, resolved_us), -1
    FROM outcomes WHERE admitted AND resolved_us IS NOT NULL
),
verdicts AS (
    SELECT request_id, label, handling_cost
    FROM feedback
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labeled_at DESC, feedback_id DESC) = 1
),
version_scores AS (
    SELECT request_id, submitted_at, version_id, deployed_at,
        1 / (1 + exp(-coalesce(list_sum(list_filter(
            [intercept, w_length * length(foo), w_amount * amount, w_tenure * tenure_days]
                || list_transform(
                    coalesce(channel_weights, []),
                    lambda entry: CASE WHEN entry.channel = r.channel THEN entry.weight END),
            lambda term: isfinite(term))), 0))) AS score
    FROM unique_requests r JOIN model_versions USING (model_name)
),
scores_in_force AS (
    SELECT request_id, version_id, score
    FROM version_scores
    WHERE deployed_at <= submitted_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY deployed_at DESC, version_id DESC) = 1
)
