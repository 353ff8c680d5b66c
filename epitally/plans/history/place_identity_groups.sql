-- uses: file_lines
WITH RECURSIVE places AS (
    SELECT min(line_id) AS first_line_id, unnest(place) FROM file_lines GROUP BY place
), links AS (
    SELECT a.first_line_id AS source, b.first_line_id AS target
    FROM places a JOIN places b USING (country, province_state)
    WHERE province_state != 'Not defined'
    UNION
    SELECT a.first_line_id, b.first_line_id
    FROM places a JOIN places b USING (country, latitude, longitude)
    WHERE latitude != 0 OR longitude != 0
), reached AS (
    SELECT first_line_id, first_line_id AS source FROM places
    UNION
    SELECT first_line_id, target FROM reached JOIN links USING (source)
)
SELECT places.*, min(source) AS group_id, count(*) AS group_size
FROM places JOIN reached USING (first_line_id)
GROUP BY ALL
