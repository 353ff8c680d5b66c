-- One row per header field and non-blank line of its file, with the field's kind.
-- uses: file_fields
WITH columns AS (
    SELECT snapshot_id, feed, unnest(fields) AS column_name,
           (generate_subscripts(fields, 1) - 1)::INT AS column_no
    FROM file_fields
    WHERE line_id IS NULL
), lines AS (
    SELECT * FROM file_fields WHERE line_id IS NOT NULL AND fields IS NOT NULL
)
SELECT snapshot_id, feed, column_no, column_name, line_id, fields[column_no + 1] AS field,
       CASE WHEN line_id IS NULL THEN 'none'
            WHEN coalesce(field, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
                THEN 'missing'
            WHEN field SIMILAR TO '-?\d+' AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN field SIMILAR TO '-?\d+(\.\d+)?' THEN 'float'
            ELSE 'text' END AS kind,
       CASE WHEN kind = 'integer' THEN 'bigint'
            WHEN kind IN ('float', 'missing') THEN 'double'
            ELSE 'string' END AS least_type
FROM columns LEFT JOIN lines USING (snapshot_id, feed)
