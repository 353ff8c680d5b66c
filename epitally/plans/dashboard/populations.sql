-- The newest positive population of each cleaned place.
SELECT struct_pack(province_state := coalesce(province_state, 'Not defined'),
                   country := if(country_region = ' Azerbaijan', 'Azerbaijan', country_region),
                   latitude := if(isfinite(lat), lat, NULL),
                   longitude := if(isfinite(lon), lon, NULL)) AS place,
       arg_max(population, place_id) AS population
FROM place_register
WHERE population > 0
GROUP BY ALL
