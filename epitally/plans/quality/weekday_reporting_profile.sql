-- uses: wide_cells
WITH clean_weeks AS (
    SELECT *, sum(rise) OVER one_week AS week_count
    FROM wide_cells
    WINDOW one_week AS (PARTITION BY feed, line_id, date_trunc('week', report_date))
    QUALIFY count(*) FILTER (rise >= 0) OVER one_week = 7 AND week_count > 0
)
SELECT feed, country, isodow(report_date)::INT AS weekday, count(*) AS weeks,
       sum(rise) / sum(week_count) AS count_share, avg((rise = 0)::INT) AS silent_share
FROM clean_weeks
GROUP BY ALL
