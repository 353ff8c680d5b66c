-- The numbered data lines of usable snapshots, with their fields read as texts and as numbers.
-- uses: file_headers
WITH typed AS (
    SELECT snapshot_id, feed, line_id, names,
           row_number() OVER (PARTITION BY snapshot_id, feed ORDER BY line_id) - 1 AS loc_id,
           list_transform(fields, lambda field:
               if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, field)) AS texts,
           list_transform(fields, lambda field:
               if(field SIMILAR TO '-?\d+(\.\d+)?', try_cast(field AS DOUBLE), NULL)) AS numbers
    FROM file_fields JOIN file_headers USING (snapshot_id, feed)
    WHERE usable AND line_id IS NOT NULL AND fields IS NOT NULL
)
SELECT *, texts[list_position(names, 'Province/State')] AS raw_province,
       texts[list_position(names, 'Country/Region')] AS raw_country,
       struct_pack(province_state := coalesce(raw_province, 'Not defined'),
                   country := if(raw_country = ' Azerbaijan', 'Azerbaijan', raw_country),
                   latitude := numbers[list_position(names, 'Lat')],
                   longitude := numbers[list_position(names, 'Long')]) AS place
FROM typed
