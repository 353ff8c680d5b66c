-- uses: wide_lines
SELECT feed, line_id, raw_country, coalesce(n.country, raw_country) AS country, world_region,
       CASE WHEN spelling = raw_country THEN 'exact'
            WHEN spelling IS NOT NULL THEN 'loose'
            ELSE 'none' END AS match_kind
FROM wide_lines
LEFT JOIN country_names n ON lower(trim(spelling, ' ')) = lower(trim(raw_country, ' '))
QUALIFY row_number() OVER (
    PARTITION BY feed, line_id ORDER BY spelling != raw_country, spelling) = 1
