-- uses: current_reports
SELECT feed, place.*, report_date, total, lag(report_date) OVER series AS previous_date,
       if(previous_date IS NULL OR country IS NULL OR latitude + longitude IS NULL,
          total, total - lag(total) OVER series) AS daily_count
FROM current_reports
WINDOW series AS (PARTITION BY feed, place ORDER BY report_date)
