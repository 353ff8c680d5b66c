-- uses: wide_cells
WITH repaired AS (
    SELECT line_id, report_date, total,
           if(total IS NULL, NULL, min(total) OVER (PARTITION BY line_id ORDER BY report_date DESC))
               AS repaired_total
    FROM wide_cells
    WHERE feed = 'confirmed'
)
SELECT *, repaired_total - coalesce(lag(repaired_total IGNORE NULLS) OVER series, 0) AS new_cases
FROM repaired
WINDOW series AS (PARTITION BY line_id ORDER BY report_date)
