WITH texts AS (
    SELECT false AS is_item, doc_id AS id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents
    UNION ALL
    SELECT true, min(item_id), regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark GROUP BY words),
positions AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
        lead(word, 4) OVER w) AS shingle
    FROM positions WINDOW w AS (PARTITION BY is_item, id ORDER BY i) QUALIFY i <= greatest(n - 4, 1)),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item GROUP BY id, item_id, size HAVING 100 * count(*) >= 80 * size)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment, first(item_id ORDER BY containment DESC, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
