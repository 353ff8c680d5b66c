-- uses: wide_cells
WITH bracketed AS (
    SELECT *, if(total IS NULL, NULL, struct_pack(column_no, total)) AS known,
           lag(known IGNORE NULLS) OVER series AS earlier,
           lead(known IGNORE NULLS) OVER series AS later
    FROM wide_cells
    WINDOW series AS (PARTITION BY feed, line_id ORDER BY report_date)
)
SELECT feed, line_id, report_date,
       coalesce(total,
                earlier.total + (later.total - earlier.total) * (column_no - earlier.column_no)
                    / (later.column_no - earlier.column_no),
                earlier.total) AS filled_total,
       CASE WHEN total IS NOT NULL THEN 'reported'
            WHEN earlier IS NULL THEN 'unknown'
            WHEN later IS NULL THEN 'carried'
            ELSE 'interpolated' END AS fill_kind
FROM bracketed
