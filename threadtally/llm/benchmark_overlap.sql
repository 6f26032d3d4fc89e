WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT row_id, is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS first
    FROM texts
), onwards AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM words
), windows AS (
    SELECT row_id, is_item, id, width, first, array_to_string(next_words[:width], ' ') AS phrase
    FROM onwards, widths
    WHERE len(next_words) >= width AND (NOT is_item OR width = least(n_words, 10))
), hits AS (
    SELECT seen.row_id, coalesce(known.id::VARCHAR, '') AS item,
           unnest(range(seen.first, seen.first + seen.width)) AS place
    FROM windows AS seen JOIN windows AS known USING (phrase)
    WHERE known.is_item AND NOT seen.is_item
), found AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_id) WHERE NOT is_item
