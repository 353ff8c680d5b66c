-- uses: value_changes
SELECT snapshot_id, previous_snapshot_id, feed, place.*, report_date,
       CASE WHEN old_total IS NULL THEN 'insert'
            WHEN new_total IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old_total, new_total
FROM value_changes
WHERE previous_snapshot_id IS NOT NULL
