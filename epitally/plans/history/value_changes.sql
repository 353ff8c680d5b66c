-- Each value that differs from the one in the previous usable snapshot, the first one's too.
-- uses: file_cells
WITH held AS (
    SELECT snapshot_id, feed, place, report_date, first(total ORDER BY loc_id, column_no) AS total
    FROM file_cells
    WHERE report_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT snapshot_id, fetched_at,
           lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_snapshot_id
    FROM feed_snapshots SEMI JOIN (FROM file_headers WHERE usable) USING (snapshot_id)
), sides AS (
    SELECT s.*, feed, place, report_date, total AS new_total
    FROM steps s JOIN held h ON h.snapshot_id = s.snapshot_id
    UNION ALL BY NAME
    SELECT s.*, feed, place, report_date, total AS old_total
    FROM steps s JOIN held h ON h.snapshot_id = s.previous_snapshot_id
)
SELECT * EXCLUDE (old_total, new_total), max(old_total) AS old_total, max(new_total) AS new_total
FROM sides
GROUP BY ALL
HAVING max(old_total) IS DISTINCT FROM max(new_total)
