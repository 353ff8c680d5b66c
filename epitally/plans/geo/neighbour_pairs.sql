-- Every ordered pair of different located series at most 25 km apart.
-- uses: located_cells
WITH series AS (SELECT line_id, latitude, longitude, week_cases FROM located_cells WHERE is_last)
SELECT a.line_id, b.line_id AS other_id, b.week_cases AS other_cases,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
FROM series a JOIN series b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
WHERE a.line_id != b.line_id AND km <= 25
