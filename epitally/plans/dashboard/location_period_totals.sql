-- uses: daily_panel
WITH periods AS (
    SELECT loc_id, grain, date_trunc(grain, report_date)::DATE AS period_start,
           count(DISTINCT report_date)::INT AS days_covered,
           sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM daily_panel)
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, confirmed - lag(confirmed) OVER w AS confirmed_change
FROM periods
WINDOW w AS (PARTITION BY loc_id, grain ORDER BY period_start)
