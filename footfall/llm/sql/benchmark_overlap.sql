WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
items AS (SELECT *, least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND size > 0),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT * FROM items UNION ALL SELECT * FROM texts, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL)
),
hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.first, found.first + found.size)) AS word
    FROM windows found JOIN windows item USING (passage)
    WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
