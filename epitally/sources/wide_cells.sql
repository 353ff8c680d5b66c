-- Every cell of the three wide feeds, with its rise and its gain over a week.
-- uses: wide_lines
WITH wide AS (
    SELECT 'confirmed' AS feed, * FROM confirmed_wide
    UNION ALL BY NAME
    SELECT 'deaths' AS feed, * FROM deaths_wide
    UNION ALL BY NAME
    SELECT 'recovered' AS feed, * FROM recovered_wide
), long AS (
    SELECT feed, line_id, replace(name[3:], '_', '/') AS date_label,
           strptime(date_label, '%m/%d/%y')::DATE AS report_date,
           if(isfinite(cell), cell, NULL) AS total
    FROM wide UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^d_')))
)
SELECT 0 AS snapshot_id, *,
       (row_number() OVER series - 1)::INT AS column_no,
       total - lag(total) OVER series AS rise,
       total - lag(total, 7) OVER series AS week_cases,
       lead(report_date) OVER series IS NULL AS is_last
FROM wide_lines JOIN long USING (feed, line_id)
WINDOW series AS (PARTITION BY feed, line_id ORDER BY report_date)
