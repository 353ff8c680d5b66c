-- uses: cleaned_reports
SELECT report_id, feed, place.*, report_date, total,
       CASE WHEN country IS NOT NULL AND latitude + longitude IS NOT NULL
                 AND report_date IS NOT NULL
            THEN total - lag(total) OVER entry END AS difference
FROM (SELECT DISTINCT * FROM cleaned_reports)
WINDOW entry AS (PARTITION BY feed, place, report_date ORDER BY published_at, report_id)
