WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
ahead AS (
    SELECT *, list(word) OVER thirteen AS next
    FROM (SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW thirteen AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
windows AS (SELECT item_id, next AS phrase FROM ahead WHERE doc_id IS NULL AND (len(next) = 13 OR place = 1)),
hits AS (
    SELECT doc_id, windows.item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM (SELECT doc_id, place, next, unnest((SELECT list(DISTINCT len(phrase)) FROM windows)) AS size FROM ahead)
    JOIN windows ON phrase = next[:size]
),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id)) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
