-- uses: wide_cells
SELECT row_number() OVER (ORDER BY line_id, column_no) - 1 AS row_key, line_id, report_date, total
FROM wide_cells
WHERE feed = 'confirmed'
