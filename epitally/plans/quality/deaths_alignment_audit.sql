-- uses: wide_lines
SELECT loc_id,
       CASE WHEN d.line_id IS NULL THEN 'no_deaths_row'
            WHEN c.line_id IS NULL THEN 'no_confirmed_row'
            ELSE 'other_place' END AS problem,
       c.line_id AS confirmed_line_id, d.line_id AS deaths_line_id,
       unnest(coalesce(c.place, d.place)),
       (SELECT min(line_id) FROM wide_lines own
        WHERE own.feed = 'deaths' AND own.place IS NOT DISTINCT FROM c.place)
            AS right_deaths_line_id
FROM (FROM wide_lines WHERE feed = 'confirmed') c
FULL JOIN (FROM wide_lines WHERE feed = 'deaths') d USING (loc_id)
WHERE c.place IS DISTINCT FROM d.place
