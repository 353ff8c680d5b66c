-- uses: file_columns AS labels, label_dates
WITH steps AS (
    SELECT *, report_date - lag(report_date IGNORE NULLS) OVER (
                  PARTITION BY snapshot_id, feed ORDER BY column_no) AS step
    FROM labels JOIN label_dates USING (date_label)
), widths AS (
    SELECT snapshot_id, feed, count(date_label)::INT AS value_columns,
           (count(date_label) - count(report_date))::INT AS undated_columns,
           count(*) FILTER (step != 1) = 0 AS dates_consecutive
    FROM file_headers LEFT JOIN steps USING (snapshot_id, feed)
    WHERE names IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_id, feed, header_problem, usable, value_columns, undated_columns, dates_consecutive,
       count(fields) AS line_count, count(line_id) - count(fields) AS blank_lines,
       if(count(names) > 0, count(*) FILTER (len(fields) < len(names)), NULL) AS short_lines,
       if(count(names) > 0, count(*) FILTER (len(fields) > len(names)), NULL) AS long_lines
FROM file_headers
LEFT JOIN widths USING (snapshot_id, feed)
LEFT JOIN (FROM file_fields WHERE line_id IS NOT NULL) USING (snapshot_id, feed)
GROUP BY ALL
