-- uses: neighbour_pairs
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT line_id, week_cases FROM located_cells WHERE is_last AND week_cases >= 50
), links AS MATERIALIZED (
    SELECT p.line_id AS member_id, other_id
    FROM neighbour_pairs p JOIN busy ON busy.line_id = other_id
), reached AS (
    SELECT line_id, line_id AS member_id FROM busy
    UNION
    SELECT line_id, other_id FROM reached JOIN links USING (member_id)
)
SELECT own.line_id, own.week_cases, min(member_id) AS cluster_id, count(*) AS cluster_size,
       sum(other.week_cases) AS cluster_cases
FROM busy own
JOIN reached USING (line_id)
JOIN busy other ON other.line_id = member_id
GROUP BY ALL
