-- The last published valid report of each feed, place and date.
-- uses: cleaned_reports
SELECT * FROM cleaned_reports
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY feed, place, report_date ORDER BY published_at DESC, report_id DESC) = 1
