-- Each file's column names, what is wrong with them, and whether its snapshot is usable.
-- uses: file_fields
WITH checked AS (
    SELECT snapshot_id, feed, fields AS names,
           CASE WHEN fields IS NULL THEN 'no_header'
                WHEN NOT list_has_all(fields, ['Province/State', 'Country/Region', 'Lat', 'Long'])
                    THEN 'missing_place_column'
                WHEN list_unique(fields) < len(fields) THEN 'repeated_column'
                WHEN len(fields) = 4 THEN 'no_value_column'
           END AS header_problem
    FROM file_fields
    WHERE line_id IS NULL
)
SELECT *, count(header_problem) OVER (PARTITION BY snapshot_id) = 0 AS usable FROM checked
