-- uses: cleaned_reports
WITH standing AS (
    SELECT *
    FROM (SELECT DISTINCT published_at::DATE AS known_on FROM cleaned_reports WHERE is_valid)
    JOIN cleaned_reports ON is_valid AND published_at::DATE <= known_on
    QUALIFY row_number() OVER (PARTITION BY known_on, feed, place
                               ORDER BY report_date DESC, published_at DESC, report_id DESC) = 1
)
SELECT known_on, feed, country, count(*) AS places, sum(total) AS total,
       min(report_date) AS oldest_date
FROM standing
GROUP BY ALL
