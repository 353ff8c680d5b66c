-- uses: first_cells, current_reports
WITH merged AS (
    SELECT coalesce(r.feed, s.feed) AS feed, coalesce(r.place, s.place) AS place,
           coalesce(r.report_date, s.report_date) AS report_date,
           coalesce(r.total, s.total) AS total,
           CASE WHEN s.feed IS NULL THEN 'inserted'
                WHEN coalesce(r.total, s.total) IS DISTINCT FROM s.total THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM first_cells s
    FULL JOIN current_reports r
           ON r.feed = s.feed AND r.place IS NOT DISTINCT FROM s.place
          AND r.report_date = s.report_date
)
SELECT feed, place.*, report_date, total,
       total - coalesce(lag(total IGNORE NULLS) OVER series, 0) AS daily_count, merge_action
FROM merged
WINDOW series AS (PARTITION BY feed, place ORDER BY report_date)
