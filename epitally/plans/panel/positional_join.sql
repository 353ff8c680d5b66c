-- uses: wide_cells
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY line_id, column_no) - 1 AS cell_no
    FROM wide_cells
)
SELECT cell_no,
       c.line_id AS confirmed_line_id, c.report_date AS confirmed_date, c.total AS confirmed,
       d.line_id AS deaths_line_id, d.report_date AS deaths_date, d.total AS deaths
FROM (FROM numbered WHERE feed = 'confirmed') c
FULL JOIN (FROM numbered WHERE feed = 'deaths') d USING (cell_no)
