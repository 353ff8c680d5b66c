-- Every delivery with its cleaned place, its date, and whether it is valid.
-- uses: report_labels AS labels, label_dates
WITH cleaned AS (
    SELECT report_id, published_at, feed,
           coalesce(province_state, 'Not defined') AS province_state,
           if(country_region = ' Azerbaijan', 'Azerbaijan', country_region) AS country,
           if(isfinite(lat), lat, NULL) AS latitude, if(isfinite(lon), lon, NULL) AS longitude,
           date_label, report_date, if(isfinite(total), total, NULL) AS total
    FROM case_reports LEFT JOIN label_dates USING (date_label)
)
SELECT *, struct_pack(province_state, country, latitude, longitude) AS place,
       feed IN ('confirmed', 'deaths', 'recovered')
           AND report_date IS NOT NULL AND total IS NOT NULL AS is_valid,
       (published_at::DATE - report_date)::INT AS delay
FROM cleaned
