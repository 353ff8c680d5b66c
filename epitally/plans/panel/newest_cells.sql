-- The cells of the newest usable snapshot, with their places as written.
-- uses: file_cells
SELECT feed, loc_id, column_no, raw_province AS province_state, raw_country AS country,
       place.latitude, place.longitude, date_label, total
FROM file_cells
WHERE snapshot_id = (SELECT max(snapshot_id) FROM file_headers WHERE usable)
