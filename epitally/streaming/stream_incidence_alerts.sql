-- The high dates of a place belong to one alert if the same low date is the next after them.
-- uses: current_reports, populations
WITH incidences AS (
    SELECT r.place, r.report_date, population,
           (r.total - earlier.total) * 100000 / population AS incidence
    FROM current_reports r
    JOIN current_reports earlier ON earlier.place IS NOT DISTINCT FROM r.place
     AND earlier.feed = r.feed AND earlier.report_date = r.report_date - 7
    JOIN populations p ON p.place IS NOT DISTINCT FROM r.place
    WHERE r.feed = 'confirmed'
), high AS (
    SELECT *, min(report_date) FILTER (incidence < 50)
                  OVER (PARTITION BY place ORDER BY report_date DESC) AS closed_on
    FROM incidences
    QUALIFY incidence >= 100
), alerts AS (
    SELECT place, min(report_date) AS opened_on, closed_on, population,
           first(report_date ORDER BY incidence DESC, report_date) AS peak_date,
           max(incidence) AS peak_incidence
    FROM high
    GROUP BY place, closed_on, population
)
SELECT place.*, * EXCLUDE (place) FROM alerts
