WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           array_to_string(words[start:start + 12], ' ') AS passage
    FROM split, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS t(start)
    WHERE kind = 'item' AND len(words) > 0
), tokens AS (
    SELECT id AS doc_id, unnest(range(len(words))) AS start, unnest(words) AS word
    FROM split WHERE kind = 'document'
), outlooks AS (
    SELECT doc_id, start, list(word) OVER (
               PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM tokens
), passages AS (
    SELECT doc_id, size, start, array_to_string(ahead[1:size], ' ') AS passage
    FROM outlooks JOIN (SELECT DISTINCT size FROM windows) ON len(ahead) >= size
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM passages JOIN windows USING (passage, size), unnest(range(start, start + size)) AS t(place)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON doc_id = id
WHERE kind = 'document'
