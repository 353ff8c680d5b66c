-- uses: cleaned_reports
WITH reports AS (SELECT DISTINCT * FROM cleaned_reports WHERE is_valid)
SELECT c.report_id AS confirmed_report_id, r.report_id AS recovered_report_id, unnest(c.place),
       c.report_date, c.total AS confirmed, r.total AS recovered
FROM (FROM reports WHERE feed = 'confirmed') c
LEFT JOIN (FROM reports WHERE feed = 'recovered') r
       ON r.place IS NOT DISTINCT FROM c.place AND r.report_date = c.report_date
      AND r.published_at BETWEEN c.published_at - INTERVAL 1 DAY AND c.published_at + INTERVAL 1 DAY
