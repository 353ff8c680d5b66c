-- uses: row_key_join
SELECT line_id, report_date, coalesce(difference, total) AS new_cases,
       difference IS NULL AND total IS NOT NULL AS is_cumulative
FROM row_key_join
