-- uses: cleaned_reports
WITH entry_delays AS (
    SELECT feed, country, min(delay) AS delay,
           last(total ORDER BY published_at, report_id)
               - first(total ORDER BY published_at, report_id) AS revision
    FROM cleaned_reports
    WHERE is_valid
    GROUP BY feed, country, place, report_date
)
SELECT feed, country, count(*) AS entries, count(*) FILTER (delay > 1) AS late_entries,
       count(*) FILTER (revision != 0) AS revised_entries, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay,
       max(delay) AS max_delay, sum(revision) AS net_revision
FROM entry_delays
GROUP BY feed, country
