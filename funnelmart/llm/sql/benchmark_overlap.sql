WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT place, start,
        list(word) OVER (
            PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (
        SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM texts
        WHERE NOT is_item
    )
), phrases AS (
    SELECT place, start, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT place, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT place, item, unnest(range(start, start + size)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (place)
WHERE NOT is_item
