WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
),
-- Up to 13 words from each place on.
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM words
),
phrases AS (
    SELECT id AS item_id, word, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)
),
hits AS (
    SELECT d.id, p.item_id, unnest(range(d.place, d.place + len(p.run))) AS place
    FROM runs d JOIN phrases p ON d.word = p.word AND d.run[:len(p.run)] = p.run
    WHERE NOT d.is_item
),
totals AS (
    SELECT t.id AS doc_id, len(t.words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(items, []) AS items
    FROM texts t
    LEFT JOIN (
        SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
        FROM hits GROUP BY id
    ) USING (id)
    WHERE NOT t.is_item
)
SELECT doc_id, n_words, n_hit, len(items) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM totals
