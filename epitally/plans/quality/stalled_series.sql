-- uses: wide_cells
WITH runs AS (
    SELECT *, column_no - row_number() OVER (PARTITION BY line_id, total ORDER BY column_no) AS run
    FROM wide_cells
    WHERE feed = 'confirmed' AND coalesce(total > 0, true)
)
SELECT line_id, min(report_date) AS first_date, max(report_date) AS last_date,
       count(*)::INT AS run_days, if(total IS NULL, 'missing', 'flat') AS stall_kind, total,
       bool_or(is_last) AS is_open
FROM runs
GROUP BY line_id, total, run
HAVING run_days >= 8
