-- uses: wide_lines
SELECT unnest(place),
       count(*) FILTER (feed = 'confirmed') AS confirmed_rows,
       count(*) FILTER (feed = 'recovered') AS recovered_rows,
       CASE WHEN confirmed_rows = 0 THEN 'dropped'
            WHEN recovered_rows = 0 THEN 'unmatched'
            WHEN recovered_rows > 1 THEN 'multiplied'
            WHEN confirmed_rows > 1 THEN 'shared'
            ELSE 'matched' END AS match_status,
       confirmed_rows * greatest(recovered_rows, 1) AS rows_per_date
FROM wide_lines
WHERE feed != 'deaths'
GROUP BY place
