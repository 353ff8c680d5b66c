-- uses: daily_panel
WITH daily AS (
    SELECT country, report_date, count(DISTINCT loc_id) AS locations,
           coalesce(sum(confirmed), 0) AS confirmed, coalesce(sum(deaths), 0) AS deaths,
           coalesce(sum(recovered), 0) AS recovered
    FROM daily_panel
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(confirmed) OVER w AS confirmed_to_date, sum(deaths) OVER w AS deaths_to_date,
       sum(recovered) OVER w AS recovered_to_date
FROM daily
WINDOW w AS (PARTITION BY country ORDER BY report_date)
