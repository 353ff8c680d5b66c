-- uses: wide_lines
SELECT feed, line_id, raw_province AS province_state, raw_country AS country, latitude, longitude,
       loc_id
FROM wide_lines
