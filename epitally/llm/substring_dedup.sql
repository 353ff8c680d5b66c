-- Per document, the words covered by a 20-word window that also starts earlier in the corpus.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
),
windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (
    SELECT doc_id, position
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(position, position + 20)) AS position FROM repeats
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM words ANTI JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
