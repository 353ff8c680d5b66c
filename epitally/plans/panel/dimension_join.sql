-- uses: wide_cells
SELECT loc_id, raw_province AS province_state, raw_country AS country, latitude, longitude,
       report_date, total AS deaths
FROM wide_cells
WHERE feed = 'deaths'
