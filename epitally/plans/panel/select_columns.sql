-- uses: source_row_id
SELECT * EXCLUDE (feed, loc_id) FROM source_row_id WHERE feed = 'confirmed'
