-- uses: cleaned_reports
SELECT feed, place.*, report_date, total, report_id, published_at,
       first_value(total) OVER entry AS first_total, row_number() OVER entry AS versions
FROM (SELECT DISTINCT * FROM cleaned_reports WHERE is_valid)
WINDOW entry AS (PARTITION BY feed, place, report_date ORDER BY published_at, report_id)
QUALIFY lead(report_id) OVER entry IS NULL
