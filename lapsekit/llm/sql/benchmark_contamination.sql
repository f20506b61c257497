WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT is_item, id, width, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), windows AS (
    SELECT is_item, id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM placed QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
