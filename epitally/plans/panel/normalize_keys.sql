-- uses: cleaned_reports
SELECT report_id, feed, place.*, report_date, total FROM cleaned_reports
