-- uses: wide_cells, populations
WITH incidences AS (
    SELECT line_id, report_date, population,
           total - lag(total, 14) OVER (PARTITION BY line_id ORDER BY report_date) AS cases_14d,
           cases_14d * 100000 / population AS incidence
    FROM wide_cells c LEFT JOIN populations p ON p.place IS NOT DISTINCT FROM c.place
    WHERE feed = 'confirmed'
    QUALIFY column_no >= 14
)
SELECT *, if(incidence IS NULL, NULL, rank() OVER world) AS world_rank
FROM incidences
WINDOW world AS (PARTITION BY report_date ORDER BY incidence DESC NULLS LAST)
