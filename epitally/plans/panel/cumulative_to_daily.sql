-- uses: current_reports
WITH totals AS (
    SELECT place, report_date,
           place.country IS NOT NULL AND place.latitude + place.longitude IS NOT NULL AS grouped,
           max(total) FILTER (feed = 'confirmed') AS confirmed,
           max(total) FILTER (feed = 'deaths') AS deaths,
           max(total) FILTER (feed = 'recovered') AS recovered
    FROM current_reports
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY place.country NULLS FIRST, place.province_state,
           place.latitude NULLS FIRST, place.longitude NULLS FIRST, report_date) - 1 AS row_key,
       place.*, report_date,
       coalesce(confirmed - if(grouped, lag(confirmed) OVER w, NULL), confirmed) AS confirmed,
       coalesce(deaths - if(grouped, lag(deaths) OVER w, NULL), deaths) AS deaths,
       coalesce(recovered - if(grouped, lag(recovered) OVER w, NULL), recovered) AS recovered
FROM totals
WINDOW w AS (PARTITION BY place ORDER BY report_date)
