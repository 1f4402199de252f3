WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM document_terms),
postings AS (
    SELECT doc_id, term, count(*) AS tf,
        count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM document_terms
    GROUP BY doc_id, term
),
impacts AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms))) AS impact
    FROM postings, corpus
),
scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM item_terms JOIN impacts USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
