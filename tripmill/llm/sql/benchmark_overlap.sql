WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), words AS (
    SELECT is_item, id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM words
), item_windows AS (
    SELECT id AS item_id, next_words AS phrase FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 10)
), document_windows AS (
    SELECT id AS doc_id, place, next_words[1:width] AS phrase
    FROM ahead JOIN (SELECT DISTINCT len(phrase) AS width FROM item_windows)
        ON width <= len(next_words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS place
    FROM document_windows JOIN item_windows USING (phrase)
), per_document AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    per_document.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN per_document ON per_document.doc_id = id
WHERE NOT is_item
