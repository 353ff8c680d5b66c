-- uses: neighbour_pairs
SELECT line_id, week_cases, count(other_id) AS neighbours,
       coalesce(sum(other_cases), 0) AS neighbour_cases,
       first(other_id ORDER BY round(km, 9), other_id) AS nearest_line_id, min(km) AS nearest_km
FROM (FROM located_cells WHERE is_last) LEFT JOIN neighbour_pairs USING (line_id)
GROUP BY ALL
