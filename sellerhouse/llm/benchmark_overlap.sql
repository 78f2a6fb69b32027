WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, size, words[place + 1:place + size] AS passage
    FROM (
        SELECT *, least(len(words), 10) AS size, unnest(range(len(words) - size + 1)) AS place
        FROM texts WHERE doc_id IS NULL AND len(words) > 0
    )
), passages AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS place,
           unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM passages JOIN windows USING (size, passage)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(n_hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
       sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
