-- uses: cleaned_reports
SELECT DISTINCT report_id, published_at, feed, place.*, date_label, report_date, total,
       CASE WHEN is_valid THEN 'accepted'
            WHEN feed NOT IN ('confirmed', 'deaths', 'recovered') THEN 'unknown_feed'
            WHEN report_date IS NULL THEN 'bad_date'
            ELSE 'no_total' END AS outcome
FROM cleaned_reports
