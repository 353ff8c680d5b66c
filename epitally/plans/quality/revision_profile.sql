-- uses: cleaned_reports
WITH aged AS (
    SELECT *, min(published_at::DATE) OVER (PARTITION BY feed, place, report_date) AS first_day,
           published_at::DATE - first_day AS age,
           max(published_at::DATE) OVER () - first_day AS age_reached
    FROM cleaned_reports
    WHERE is_valid
), ages AS (
    SELECT feed, unnest(range(max(age) + 1))::INT AS age_days FROM aged GROUP BY feed
), states AS (
    SELECT feed, age_days,
           last(total ORDER BY published_at, report_id) AS final,
           last(total ORDER BY published_at, report_id) FILTER (age <= age_days) AS held,
           coalesce(last(total ORDER BY published_at, report_id) FILTER (age < age_days),
                    first(total ORDER BY published_at, report_id)) AS held_before
    FROM aged JOIN ages USING (feed)
    WHERE age_days <= age_reached
    GROUP BY feed, place, report_date, age_days
)
SELECT feed, age_days, count(*) AS entries,
       count(*) FILTER (held != held_before) AS revised_entries,
       count(*) FILTER (held != final) AS pending_entries,
       sum(final - held) AS net_pending, sum(abs(final - held)) AS abs_pending,
       abs_pending / nullif(sum(abs(final)), 0) AS pending_share
FROM states
GROUP BY feed, age_days
