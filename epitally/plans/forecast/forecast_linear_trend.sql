-- uses: wide_cells
WITH numbered AS (
    SELECT *, max(report_date) OVER () AS last_date, report_date - last_date AS day_no
    FROM wide_cells
), lines AS (
    SELECT feed, line_id, last_date, count(rise)::INT AS points_used,
           regr_slope(rise, day_no) AS slope, regr_intercept(rise, day_no) AS intercept
    FROM numbered
    WHERE day_no > -28
    GROUP BY ALL
)
SELECT feed, line_id, horizon, last_date + horizon AS forecast_date, points_used, slope, intercept,
       greatest(intercept + slope * horizon, 0) AS forecast
FROM (SELECT *, unnest(generate_series(1, 14))::INT AS horizon FROM lines WHERE points_used >= 7)
