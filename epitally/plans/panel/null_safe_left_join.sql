-- uses: wide_cells
SELECT c.line_id AS confirmed_line_id, c.report_date, r.line_id AS recovered_line_id,
       unnest(c.place), c.total AS confirmed, r.total AS recovered
FROM (FROM wide_cells WHERE feed = 'confirmed') c
LEFT JOIN (FROM wide_cells WHERE feed = 'recovered') r
       ON r.place IS NOT DISTINCT FROM c.place AND r.report_date = c.report_date
