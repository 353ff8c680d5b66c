-- The names of the three types happen to sort from the narrowest to the widest.
-- uses: field_kinds
WITH typed AS (
    SELECT *, max(least_type) OVER (PARTITION BY snapshot_id, feed, column_no) AS type_in_file,
           max(least_type) OVER (PARTITION BY feed, column_name) AS column_type
    FROM field_kinds
    WHERE kind != 'none'
)
SELECT feed, column_name, column_type,
       count(*) FILTER (kind = 'missing') AS missing_fields,
       count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'float') AS float_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       arg_min(field, (line_id, field)) FILTER (kind = 'text') AS first_text,
       min(line_id) FILTER (kind = 'text') AS first_text_line_id,
       count(DISTINCT snapshot_id) AS downloads, min(type_in_file) AS narrowest_type,
       min(snapshot_id) FILTER (type_in_file = column_type) AS widened_in
FROM typed
GROUP BY ALL
