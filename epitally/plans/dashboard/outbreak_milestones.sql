-- uses: wide_cells
SELECT line_id,
       min(report_date) FILTER (total >= 1) AS first_case_date,
       min(report_date) FILTER (total >= 100) AS date_100,
       min(report_date) FILTER (total >= 1000) AS date_1000,
       first(report_date ORDER BY week_cases DESC, report_date)
           FILTER (week_cases IS NOT NULL) AS peak_date,
       max(week_cases) AS peak_week_cases,
       arg_max(total, report_date) FILTER (total IS NOT NULL) AS last_total,
       if(peak_week_cases > 0, max(week_cases) FILTER (is_last) / peak_week_cases, NULL)
           AS share_of_peak
FROM wide_cells
WHERE feed = 'confirmed'
GROUP BY line_id
