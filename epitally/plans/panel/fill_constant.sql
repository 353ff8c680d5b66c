-- uses: wide_lines
SELECT feed, line_id, province_state, raw_province IS NULL AS was_missing FROM wide_lines
