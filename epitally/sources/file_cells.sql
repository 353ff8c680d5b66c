-- Every cell of the usable snapshots.
-- uses: file_lines, file_columns AS labels, label_dates
SELECT snapshot_id, feed, line_id, loc_id, column_no, raw_province, raw_country, place,
       date_label, report_date, numbers[field_no] AS total
FROM file_lines JOIN labels USING (snapshot_id, feed) JOIN label_dates USING (date_label)
