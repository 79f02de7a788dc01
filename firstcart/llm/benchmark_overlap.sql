WITH
texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, coalesce(text, '') AS text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
lengths AS (
    SELECT DISTINCT least(len(words), 13) AS length FROM texts WHERE is_item AND words != []
),
words AS (
    SELECT is_item, id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM texts
),
runs AS (
    SELECT is_item, id, n_words, start, length, array_to_string(onward[1:length], ' ') AS passage
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS onward
        FROM words
    )
    JOIN lengths ON length <= len(onward)
),
hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item_id,
           unnest(range(doc.start, doc.start + doc.length)) AS position
    FROM runs doc JOIN runs item USING (passage)
    WHERE NOT doc.is_item AND item.is_item AND item.length = least(item.n_words, 13)
)
SELECT id AS doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
