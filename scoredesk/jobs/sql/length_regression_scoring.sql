WITH fitted AS (
    SELECT CASE WHEN var_pop(length(text)) > 0 THEN regr_slope(quality, length(text)) ELSE 0 END AS slope,
        avg(quality) - slope * avg(length(text)) AS intercept
    FROM documents JOIN labels USING (doc_id)
    WHERE text IS NOT NULL AND quality IS NOT NULL
)
SELECT doc_id, (SELECT intercept FROM fitted) + (SELECT slope FROM fitted) * length(text) AS prediction
FROM documents
