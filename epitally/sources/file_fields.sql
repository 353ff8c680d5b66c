-- The fields of each file's header (null line_id) and lines; null where the text is blank.
WITH headers AS (
    SELECT snapshot_id, unnest(['confirmed', 'deaths', 'recovered']) AS feed,
           unnest([confirmed_header, deaths_header, recovered_header]) AS line_text
    FROM feed_snapshots
), texts AS (
    SELECT * FROM headers
    UNION ALL BY NAME
    SELECT * FROM feed_lines SEMI JOIN headers USING (snapshot_id, feed)
)
SELECT snapshot_id, feed, line_id,
       CASE WHEN trim(line_text, ' ') != '' THEN list_transform(
           regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
           lambda field: if(field[1] = '"',
                            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                                || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
                            field))
       END AS fields
FROM texts
