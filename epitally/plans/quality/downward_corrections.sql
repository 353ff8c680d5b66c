-- uses: wide_cells
WITH falls AS (
    SELECT feed, line_id, report_date, total,
           lag(report_date) OVER series AS previous_date, lag(total) OVER series AS previous_total
    FROM wide_cells
    WHERE total IS NOT NULL
    WINDOW series AS (PARTITION BY feed, line_id ORDER BY report_date)
    QUALIFY total < previous_total
)
SELECT *, previous_total - total AS fall,
       (SELECT min(c.report_date) FROM wide_cells c
        WHERE c.feed = f.feed AND c.line_id = f.line_id
          AND c.report_date > f.report_date AND c.total >= f.previous_total) AS regained_date
FROM falls f
