-- uses: newest_cells
SELECT province_state AS "Province/State", country AS "Country", latitude, longitude,
       loc_id AS "Key", date_label AS "Date", total AS "Confirmed", loc_id
FROM newest_cells
WHERE feed = 'confirmed'
