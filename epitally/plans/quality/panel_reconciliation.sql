-- uses: daily_panel
WITH sources AS (
    SELECT loc_id, line_id, arg_max(total, column_no) FILTER (total IS NOT NULL) AS last_total,
           CASE WHEN country IS NULL OR latitude + longitude IS NULL THEN 'null_key'
                WHEN max(column_no) FILTER (total IS NOT NULL)
                     - min(column_no) FILTER (total IS NOT NULL) >= count(total) THEN 'gap'
                ELSE 'none' END AS cause
    FROM cells
    WHERE feed = 'confirmed'
    GROUP BY loc_id, line_id, country, latitude, longitude
)
SELECT loc_id, line_id, panel_sum, last_total, panel_sum - last_total AS excess, cause
FROM sources
JOIN (SELECT loc_id, sum(confirmed) AS panel_sum FROM daily_panel GROUP BY ALL) USING (loc_id)
