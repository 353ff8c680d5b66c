-- uses: value_changes
SELECT feed, place.*, report_date, (count(new_total) OVER entry)::INT AS version_no,
       new_total AS total,
       snapshot_id AS from_snapshot_id, lead(snapshot_id) OVER entry AS to_snapshot_id,
       fetched_at AS valid_from, lead(fetched_at) OVER entry AS valid_to
FROM value_changes
WINDOW entry AS (PARTITION BY feed, place, report_date ORDER BY snapshot_id)
QUALIFY new_total IS NOT NULL
