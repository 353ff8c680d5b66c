-- uses: wide_cells
WITH weekly AS (
    SELECT feed, country, column_no, coalesce(sum(week_cases), 0) AS cases
    FROM wide_cells
    GROUP BY ALL
), correlations AS (
    SELECT c.country, lag_days, count(d.cases)::INT AS pair_count,
           if(count(DISTINCT c.cases) FILTER (d.cases IS NOT NULL) > 1
                  AND count(DISTINCT d.cases) > 1,
              corr(c.cases, d.cases), NULL) AS correlation
    FROM (SELECT *, unnest(range(29))::INT AS lag_days FROM weekly WHERE feed = 'confirmed') c
    SEMI JOIN wide_lines l ON l.feed = 'deaths' AND l.country IS NOT DISTINCT FROM c.country
    LEFT JOIN (FROM weekly WHERE feed = 'deaths') d
           ON d.country IS NOT DISTINCT FROM c.country
          AND d.column_no = if(c.column_no >= 7, c.column_no + lag_days, NULL)
    GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND row_number() OVER best_first = 1 AS is_best
FROM correlations
WINDOW best_first AS (PARTITION BY country ORDER BY round(correlation, 9) DESC NULLS LAST, lag_days)
