WITH texts AS (
    SELECT false AS is_item, doc_id AS id, coalesce(text, '') AS text FROM documents
    UNION ALL
    SELECT true, item_id, coalesce(text, '') FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), words AS (
    SELECT row_number() OVER () AS text_no, is_item, id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT DISTINCT id AS item_id, len(run) AS size, run FROM ahead WHERE is_item AND len(run) = least(n_words, 13)
), scanned AS (
    SELECT id, place, size, run[1:size] AS run FROM ahead, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS place FROM scanned JOIN windows USING (size, run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
