-- The confirmed cells of series that have real coordinates.
-- uses: wide_cells
SELECT * FROM wide_cells
WHERE feed = 'confirmed' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND (latitude != 0 OR longitude != 0)
