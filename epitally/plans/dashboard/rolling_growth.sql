-- uses: wide_cells
WITH weeks AS (
    SELECT *, lag(total, 7) OVER series AS earlier, lag(week_cases, 7) OVER series AS week_before
    FROM wide_cells
    WHERE feed = 'confirmed'
    WINDOW series AS (PARTITION BY line_id ORDER BY report_date)
)
SELECT line_id, report_date, week_cases, week_cases / 7 AS daily_average,
       CASE WHEN week_before > 0 THEN week_cases / week_before END AS growth_factor,
       CASE WHEN total > earlier AND earlier > 0 THEN 7 * ln(2) / ln(total / earlier)
       END AS doubling_days
FROM weeks
