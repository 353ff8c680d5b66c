-- uses: wide_cells
SELECT loc_id, report_date, raw_province AS province_state, raw_country AS country,
       latitude, longitude, total AS confirmed
FROM wide_cells
WHERE feed = 'confirmed'
