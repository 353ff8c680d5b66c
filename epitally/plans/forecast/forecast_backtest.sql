-- uses: wide_cells
WITH origins AS (
    SELECT country, rise, week_cases, lag(week_cases, 7) OVER series AS week_before,
           [struct_pack(horizon := 1, actual := lead(total, 1) OVER series - total),
            struct_pack(horizon := 7, actual := lead(total, 7) OVER series - total),
            struct_pack(horizon := 14, actual := lead(total, 14) OVER series - total)] AS outcomes
    FROM wide_cells
    WHERE feed = 'confirmed'
    WINDOW series AS (PARTITION BY line_id ORDER BY report_date)
), attempts AS (
    SELECT country, horizon, actual, unnest(['last_day', 'week_mean', 'week_trend']) AS method_name,
           unnest([rise, week_cases / 7, (2 * week_cases - week_before) / 7]) AS rate
    FROM (SELECT *, unnest(outcomes, recursive := true) FROM origins)
    WHERE rise + week_cases + week_before + actual IS NOT NULL
)
SELECT country, method_name, horizon, count(*) AS trials,
       avg(abs(greatest(horizon * rate, 0) - actual)) AS mean_abs_error,
       mean_abs_error / nullif(avg(abs(actual)), 0) AS relative_error
FROM attempts
GROUP BY country, method_name, horizon
