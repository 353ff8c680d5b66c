-- uses: current_reports
WITH grid AS (
    SELECT feed, place, unnest(generate_series(
               min(report_date), (SELECT max(report_date) FROM current_reports), INTERVAL 1 DAY
           ))::DATE AS report_date
    FROM current_reports
    GROUP BY feed, place
)
SELECT g.feed, unnest(g.place), g.report_date, max(r.report_date) AS source_date,
       arg_max(total, r.report_date) AS total, (g.report_date - source_date)::INT AS age_days
FROM grid g
JOIN current_reports r
  ON r.feed = g.feed AND r.place IS NOT DISTINCT FROM g.place AND r.report_date <= g.report_date
GROUP BY g.feed, g.place, g.report_date
