-- uses: cleaned_reports
SELECT feed, date_trunc('hour', published_at) AS window_start, count(*) AS deliveries,
       count(DISTINCT report_id) AS reports,
       count(DISTINCT report_id) FILTER (NOT is_valid) AS invalid_reports,
       count(DISTINCT report_id) FILTER (is_valid AND delay > 1) AS late_reports,
       max(delay) FILTER (is_valid) AS max_delay_days
FROM cleaned_reports
GROUP BY ALL
