-- Every document cut after two drawn numbers of lines, with its middle moved to the end.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           list_transform([1, 9, 17, 25], lambda start:
               ('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT) AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1:low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:], ''), '') AS tail,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm'
                ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
