-- uses: cleaned_reports
WITH gaps AS (
    SELECT place, published_at AS silent_since,
           lead(published_at) OVER (PARTITION BY place ORDER BY published_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(published_at) OVER ())) - epoch_us(published_at)
               AS micros
    FROM (SELECT DISTINCT place, published_at FROM cleaned_reports)
)
SELECT place.*, silent_since, resumed_at, micros // 3600000000 AS silent_hours
FROM gaps
WHERE micros > 72 * 3600000000
