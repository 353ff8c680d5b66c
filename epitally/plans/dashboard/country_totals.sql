-- The sum of the latest known totals of each feed and country on each date.
-- uses: wide_cells
WITH carried AS (
    SELECT feed, country, report_date, last_value(total IGNORE NULLS) OVER series AS total
    FROM wide_cells
    WINDOW series AS (PARTITION BY feed, line_id ORDER BY report_date)
)
SELECT feed, country, report_date, coalesce(sum(total), 0) AS total FROM carried GROUP BY ALL
