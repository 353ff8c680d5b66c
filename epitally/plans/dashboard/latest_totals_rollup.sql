-- uses: wide_cells
WITH latest AS (
    SELECT feed, line_id, world_region, coalesce(n.country, raw_country) AS country, province_state,
           arg_max(total, report_date) FILTER (total IS NOT NULL) AS total
    FROM wide_cells LEFT JOIN country_names n ON spelling = raw_country
    GROUP BY ALL
)
SELECT CASE grouping(world_region, country, province_state)
           WHEN 0 THEN 'province' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'world'
       END AS rollup_level,
       world_region, country, province_state,
       count(*) FILTER (feed = 'confirmed') AS locations,
       coalesce(sum(total) FILTER (feed = 'confirmed'), 0) AS confirmed,
       coalesce(sum(total) FILTER (feed = 'deaths'), 0) AS deaths,
       coalesce(sum(total) FILTER (feed = 'recovered'), 0) AS recovered,
       if(confirmed > 0, deaths / confirmed, NULL) AS fatality_rate
FROM latest
GROUP BY ROLLUP (world_region, country, province_state)
