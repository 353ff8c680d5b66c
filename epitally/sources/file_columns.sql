-- The value columns of each file.
-- uses: file_headers
SELECT *,
       (row_number() OVER (PARTITION BY snapshot_id, feed ORDER BY field_no) - 1)::INT AS column_no
FROM (SELECT snapshot_id, feed, unnest(names) AS date_label,
             generate_subscripts(names, 1) AS field_no
      FROM file_headers)
WHERE date_label NOT IN ('Province/State', 'Country/Region', 'Lat', 'Long')
