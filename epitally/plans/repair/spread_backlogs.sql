-- uses: wide_cells
WITH runs AS (
    SELECT *, count(*) FILTER (rise IS DISTINCT FROM 0) OVER (
                  PARTITION BY line_id ORDER BY report_date DESC) AS run
    FROM wide_cells
    WHERE feed = 'confirmed'
)
SELECT line_id, report_date, rise,
       if(max(rise) OVER w > 0, count(*) OVER w, 1)::INT AS span_days,
       if(max(rise) OVER w > 0, max(rise) OVER w / span_days, rise) AS spread_rise
FROM runs
WINDOW w AS (PARTITION BY line_id, run)
