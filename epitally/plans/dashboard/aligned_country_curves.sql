-- uses: country_totals
WITH started AS (
    SELECT *, min(report_date) FILTER (total >= 100) OVER (PARTITION BY country) AS day_zero
    FROM country_totals
    WHERE feed = 'confirmed'
    QUALIFY report_date >= day_zero
)
SELECT country, (report_date - day_zero)::INT AS day_no, report_date, total,
       total / first_value(total) OVER (PARTITION BY country ORDER BY report_date)
           AS multiple_of_start,
       (rank() OVER (PARTITION BY day_no ORDER BY total DESC))::INT AS peer_rank
FROM started
