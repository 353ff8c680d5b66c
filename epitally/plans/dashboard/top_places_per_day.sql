-- uses: wide_cells
SELECT country, report_date,
       (row_number() OVER (country_day ORDER BY rise DESC, line_id))::INT AS place_rank,
       line_id, province_state, rise AS new_cases,
       rise / sum(rise) OVER country_day AS country_share
FROM wide_cells
WHERE feed = 'confirmed' AND rise > 0
WINDOW country_day AS (PARTITION BY country, report_date)
QUALIFY place_rank <= 5
