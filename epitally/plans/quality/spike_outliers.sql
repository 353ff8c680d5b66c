-- uses: wide_cells
WITH surrounded AS (
    SELECT line_id, report_date, rise,
           median(rise) OVER around AS local_median, mad(rise) OVER around AS local_spread
    FROM wide_cells
    WHERE feed = 'confirmed'
    WINDOW around AS (PARTITION BY line_id ORDER BY report_date
                      ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
    QUALIFY count(rise) OVER around >= 8
)
SELECT *, (rise - local_median) / greatest(local_spread, 1) AS score
FROM surrounded
WHERE abs(score) > 10
