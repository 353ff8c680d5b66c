-- uses: wide_lines
SELECT feed, line_id, raw_country, country FROM wide_lines
