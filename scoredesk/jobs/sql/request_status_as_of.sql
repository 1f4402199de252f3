SELECT request_id,
    CASE
        WHEN status = 'rejected' OR (status = 'ok' AND replied_us <= cut_us) THEN status
        WHEN deadline_us <= cut_us THEN 'timeout'
        WHEN dequeued_us <= cut_us THEN 'scoring'
        ELSE 'queued'
    END AS status,
    CASE
        WHEN status = 'rejected' OR (status = 'ok' AND replied_us <= cut_us) THEN NULL
        WHEN deadline_us <= cut_us THEN NULL
        ELSE cut_us - submitted_us
    END AS age_us
FROM (SELECT *, epoch_us(TIMESTAMPTZ '2025-03-09 00:00:00+00') AS cut_us FROM outcomes)
WHERE submitted_us <= cut_us
