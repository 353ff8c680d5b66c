-- uses: current_reports
WITH standing AS (
    SELECT * FROM current_reports
    QUALIFY report_date = max(report_date) OVER (PARTITION BY feed, place)
)
SELECT country, coalesce(sum(total) FILTER (feed = 'confirmed'), 0) AS confirmed,
       coalesce(sum(total) FILTER (feed = 'deaths'), 0) AS deaths,
       coalesce(sum(total) FILTER (feed = 'recovered'), 0) AS recovered,
       count(DISTINCT place) AS places, max(report_date) AS newest_date
FROM standing
GROUP BY country
