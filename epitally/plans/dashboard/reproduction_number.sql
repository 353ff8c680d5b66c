-- uses: wide_cells
WITH carried AS (
    SELECT line_id, country, report_date, is_last, last_value(total IGNORE NULLS) OVER line AS total
    FROM wide_cells
    WHERE feed = 'confirmed'
    WINDOW line AS (PARTITION BY line_id ORDER BY report_date)
), despiked AS (
    SELECT * REPLACE (if(total IS NULL, NULL, list_median([
               coalesce(lag(total) OVER line, total), total, coalesce(lead(total) OVER line, total)
           ])) AS total)
    FROM carried
    WINDOW line AS (PARTITION BY line_id ORDER BY report_date)
), held AS (
    SELECT *, lag(total) OVER line AS previous,
           previous + greatest(previous - coalesce(lag(total, 8) OVER line, 0), 0) + 20 AS highest,
           if(is_last AND total NOT BETWEEN previous AND highest, previous, total) AS plausible
    FROM despiked
    WINDOW line AS (PARTITION BY line_id ORDER BY report_date)
), country_totals AS (
    SELECT country, report_date, coalesce(sum(steady), 0) AS total
    FROM (SELECT *, min(plausible) OVER (PARTITION BY line_id ORDER BY report_date DESC) AS steady
          FROM held)
    GROUP BY ALL
), weekly AS (
    SELECT country, report_date, total - lag(total, 7) OVER series AS week_cases
    FROM country_totals
    WINDOW series AS (PARTITION BY country ORDER BY report_date)
    QUALIFY row_number() OVER series > 7
), sources AS (
    SELECT w.*, e.week_cases AS earlier_cases, w.report_date - e.report_date AS lag_days,
           lag_days ^ 3 * exp(-lag_days / 1.25) AS density
    FROM weekly w JOIN weekly e ON e.country IS NOT DISTINCT FROM w.country
    WHERE lag_days BETWEEN 1 AND 14
)
SELECT country, report_date, week_cases,
       (1 + week_cases) / (0.2 + weighted_avg(earlier_cases, density)) AS reproduction_number,
       sqrt(1 + week_cases) / (0.2 + weighted_avg(earlier_cases, density)) AS standard_deviation
FROM sources
GROUP BY country, report_date, week_cases
HAVING count(*) = 14 AND week_cases >= 12 AND weighted_avg(earlier_cases, density) > 12 - 1e-9
