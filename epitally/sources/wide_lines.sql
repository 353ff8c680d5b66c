-- Every line of the three wide feeds, with its place as written and as cleaned.
WITH lines AS (
    SELECT 'confirmed' AS feed, line_id, province_state, country_region, lat, lon
    FROM confirmed_wide
    UNION ALL
    SELECT 'deaths', line_id, province_state, country_region, lat, lon FROM deaths_wide
    UNION ALL
    SELECT 'recovered', line_id, province_state, country_region, lat, lon FROM recovered_wide
), cleaned AS (
    SELECT feed, line_id,
           row_number() OVER (PARTITION BY feed ORDER BY line_id) - 1 AS loc_id,
           province_state AS raw_province, country_region AS raw_country,
           coalesce(province_state, 'Not defined') AS province_state,
           if(country_region = ' Azerbaijan', 'Azerbaijan', country_region) AS country,
           if(isfinite(lat), lat, NULL) AS latitude, if(isfinite(lon), lon, NULL) AS longitude
    FROM lines
)
SELECT *, struct_pack(province_state, country, latitude, longitude) AS place FROM cleaned
