WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION
        SELECT true, item_id, text FROM benchmark
    )
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING share >= 0.5
    UNION ALL
    SELECT doc.id, item.id, 1
    FROM (FROM texts WHERE is_item AND len(words) BETWEEN 1 AND 4) AS item
    JOIN (FROM texts WHERE NOT is_item) AS doc
        ON contains(' ' || array_to_string(doc.words, ' ') || ' ', ' ' || array_to_string(item.words, ' ') || ' ')
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
    coalesce(string_agg(item_id, ',' ORDER BY share DESC, item_id), '') AS items
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
