-- uses: wide_lines
WITH loose AS (
    SELECT feed, line_id, place, coalesce(latitude, 0) AS y, coalesce(longitude, 0) AS x,
           (lower(trim(province_state, ' ')), lower(trim(country, ' ')),
            latitude IS NULL, longitude IS NULL) AS names
    FROM wide_lines
), best AS (
    SELECT c.line_id, r.line_id AS recovered_line_id,
           count(*) OVER (PARTITION BY c.line_id) AS candidates,
           if(c.place IS NOT DISTINCT FROM r.place, 'exact', 'loose') AS match_kind
    FROM loose c JOIN loose r ON r.names IS NOT DISTINCT FROM c.names
    WHERE c.feed = 'confirmed' AND r.feed = 'recovered'
      AND abs(c.y - r.y) <= 0.01 AND abs(c.x - r.x) <= 0.01
    QUALIFY row_number() OVER (
        PARTITION BY c.line_id ORDER BY abs(c.y - r.y) + abs(c.x - r.x), r.line_id) = 1
)
SELECT line_id AS confirmed_line_id, recovered_line_id, coalesce(candidates, 0) AS candidates,
       coalesce(match_kind, 'none') AS match_kind
FROM loose LEFT JOIN best USING (line_id)
WHERE feed = 'confirmed'
