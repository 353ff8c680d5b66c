-- uses: first_cells
WITH counted AS (
    SELECT *, total - coalesce(lag(total IGNORE NULLS) OVER series, 0) AS increment
    FROM first_cells
    WINDOW series AS (PARTITION BY feed, place ORDER BY report_date)
)
SELECT unnest(place), report_date,
       max(total) FILTER (feed = 'confirmed') AS confirmed_total,
       max(total) FILTER (feed = 'deaths') AS deaths_total,
       max(total) FILTER (feed = 'recovered') AS recovered_total,
       max(increment) FILTER (feed = 'confirmed') AS confirmed,
       max(increment) FILTER (feed = 'deaths') AS deaths,
       max(increment) FILTER (feed = 'recovered') AS recovered
FROM counted
GROUP BY place, report_date
