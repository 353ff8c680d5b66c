-- The cells of the first line of each feed and cleaned place.
-- uses: wide_cells
SELECT feed, place, report_date, total
FROM wide_cells
QUALIFY line_id = min(line_id) OVER (PARTITION BY feed, place)
