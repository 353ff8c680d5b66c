-- uses: wide_cells
SELECT feed, line_id, column_no, raw_province AS province_state, raw_country AS country,
       latitude, longitude, date_label, total
FROM wide_cells
