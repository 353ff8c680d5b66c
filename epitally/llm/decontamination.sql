-- Every document with every benchmark item of whose distinct 5-word shingles it holds 80% or more.
-- An item of fewer words is one shingle of its own width.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
words AS (
    SELECT kind, id, least(len(words), 5) AS width, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts)
),
runs AS (
    SELECT kind, id, width, list(word) OVER (
               PARTITION BY kind, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS run
    FROM words
),
items AS (
    SELECT id AS item_id, width, run AS shingle, count(*) OVER (PARTITION BY id) AS n_item_shingles
    FROM (SELECT DISTINCT * FROM runs WHERE kind = 'item' AND len(run) = width)
),
shingles AS (
    SELECT DISTINCT id AS doc_id, run[1:widths.width] AS shingle
    FROM runs, (SELECT DISTINCT width FROM items) AS widths
    WHERE kind = 'document'
)
SELECT
    doc_id,
    item_id,
    count(*) AS n_shared,
    n_item_shingles,
    count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle)
GROUP BY doc_id, item_id, n_item_shingles
HAVING 100 * count(*) >= 80 * n_item_shingles
