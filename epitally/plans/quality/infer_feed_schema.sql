-- The names of the three types happen to sort from the narrowest to the widest.
-- uses: field_kinds
SELECT snapshot_id, feed, column_no, column_name, max(least_type) AS column_type,
       count(*) FILTER (kind = 'missing') AS missing_fields,
       count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'float') AS float_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       arg_min(field, line_id) FILTER (kind = 'text') AS first_text,
       min(line_id) FILTER (kind = 'text') AS first_text_line_id
FROM field_kinds
GROUP BY ALL
