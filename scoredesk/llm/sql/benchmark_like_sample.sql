-- DuckDB has no CRC-32, so it is worked out bit by bit with the reflected polynomial 0xEDB88320.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
),
neighbours AS (SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS follower FROM texts),
features AS (
    SELECT doc_id, word AS feature FROM neighbours
    UNION ALL
    SELECT doc_id, word || ' ' || follower FROM neighbours WHERE follower IS NOT NULL
),
feature_bits AS (
    SELECT feature, flatten(list_transform(
        regexp_extract_all(hex(feature), '..'),
        lambda byte: list_transform(range(8), lambda place: (('0x' || byte)::BIGINT >> place) & 1)
    )) AS bits
    FROM (SELECT DISTINCT feature FROM features)
),
buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        bits, lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM feature_bits
),
hashed AS (SELECT doc_id, bucket FROM features JOIN buckets USING (feature)),
histograms AS (
    SELECT bucket, count(doc_id)::DOUBLE AS s, (count(*) - count(doc_id))::DOUBLE AS t
    FROM hashed
    GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM histograms
),
weights AS (
    SELECT doc_id, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM hashed JOIN gains USING (bucket)
    GROUP BY doc_id
),
scored AS (
    SELECT doc_id, len(words) >= 20 AS eligible,
        coalesce(n, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
        ('0x' || left(sha256('7:' || doc_id), 8))::BIGINT::DOUBLE AS lot,
        weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (doc_id)
    WHERE doc_id IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id) AS place,
        25 * count(*) FILTER (eligible) OVER () // 100 AS quota
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= quota THEN place END AS rank
FROM placed
