-- uses: first_cells
WITH totals AS (
    SELECT line_id, c.report_date, c.total AS confirmed,
           max(o.total) FILTER (o.feed = 'deaths') AS deaths,
           max(o.total) FILTER (o.feed = 'recovered') AS recovered
    FROM wide_cells c
    JOIN first_cells o ON o.place IS NOT DISTINCT FROM c.place AND o.report_date = c.report_date
    WHERE c.feed = 'confirmed'
    GROUP BY ALL
)
SELECT *, confirmed - deaths - recovered AS active_cases,
       if(confirmed > 0, deaths / confirmed, NULL) AS fatality_rate,
       if(confirmed > 0, recovered / confirmed, NULL) AS recovery_rate,
       (confirmed < coalesce(deaths, 0) + coalesce(recovered, 0)) IS TRUE AS is_impossible
FROM totals
