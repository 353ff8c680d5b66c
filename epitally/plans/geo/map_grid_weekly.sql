-- uses: located_cells
SELECT square_degrees, floor(latitude / square_degrees)::INT AS grid_row,
       floor(longitude / square_degrees)::INT AS grid_col,
       date_trunc('week', report_date)::DATE AS week_start,
       sum(rise) AS new_cases, count(DISTINCT line_id) AS locations
FROM (SELECT *, unnest([1, 4, 16]) AS square_degrees FROM located_cells)
WHERE rise IS NOT NULL
GROUP BY ALL
