-- uses: cleaned_reports
SELECT date_label, count(*) AS deliveries, report_date FROM cleaned_reports GROUP BY ALL
