WITH split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS one FROM split
), grams AS (
    SELECT *, lag(one) OVER reading || ' ' || one AS two,
           lag(one, 2) OVER reading || ' ' || lag(one) OVER reading || ' ' || one AS three
    FROM tokens WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
           count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, log10(CASE
               WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
               WHEN c2 > 0 THEN pow(0.4, least(place, 2) - 1) * c2 / lag(c1) OVER reading
               WHEN c1 > 0 THEN pow(0.4, least(place, 2)) * c1 / c0
               ELSE pow(0.4, least(place, 2) + 1) / (c0 + 1) END) AS score
    FROM elsewhere WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log_score,
       pow(10, -avg(score)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
