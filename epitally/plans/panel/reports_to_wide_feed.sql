-- uses: current_reports
WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT feed, place FROM current_reports)
    JOIN (SELECT DISTINCT feed, report_date FROM current_reports) USING (feed)
)
SELECT g.feed, unnest(g.place), min(g.report_date) AS first_date, max(g.report_date) AS last_date,
       list(total ORDER BY g.report_date) AS totals, count(total)::INT AS filled_days
FROM grid g
LEFT JOIN current_reports r
       ON r.feed = g.feed AND r.place IS NOT DISTINCT FROM g.place AND r.report_date = g.report_date
GROUP BY g.feed, g.place
