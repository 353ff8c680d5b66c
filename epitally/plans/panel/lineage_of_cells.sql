-- The panel rows of each snapshot in `cells`, with the lines, totals and differences behind them.
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY snapshot_id, feed ORDER BY loc_id, column_no) AS cell_no
    FROM cells
), pairs AS (
    SELECT snapshot_id, cell_no, c.report_date, c.loc_id,
           c.line_id AS confirmed_line_id, c.total AS confirmed_total,
           d.line_id AS deaths_line_id, d.total AS deaths_total,
           coalesce(c.place, struct_pack(province_state := 'Not defined', country := NULL,
                                         latitude := NULL, longitude := NULL)) AS place
    FROM (FROM numbered WHERE feed = 'confirmed') c
    FULL JOIN (FROM numbered WHERE feed = 'deaths') d USING (snapshot_id, cell_no)
), totals AS (
    SELECT p.*, r.line_id AS recovered_line_id, r.total AS recovered_total,
           row_number() OVER (PARTITION BY p.snapshot_id ORDER BY p.cell_no, r.cell_no) - 1
               AS row_key,
           p.place.country IS NOT NULL AND p.place.latitude + p.place.longitude IS NOT NULL
               AS grouped
    FROM pairs p
    LEFT JOIN (FROM numbered WHERE feed = 'recovered') r
           ON r.snapshot_id = p.snapshot_id AND r.place IS NOT DISTINCT FROM p.place
          AND r.report_date IS NOT DISTINCT FROM p.report_date
)
SELECT snapshot_id, place, row_key, loc_id, report_date,
       confirmed_line_id, deaths_line_id, recovered_line_id,
       confirmed_total, deaths_total, recovered_total,
       confirmed_total - if(grouped, lag(confirmed_total) OVER w, NULL) AS confirmed_diff,
       deaths_total - if(grouped, lag(deaths_total) OVER w, NULL) AS deaths_diff,
       recovered_total - if(grouped, lag(recovered_total) OVER w, NULL) AS recovered_diff
FROM totals
WINDOW w AS (PARTITION BY snapshot_id, loc_id ORDER BY row_key)
