-- uses: snapshot_backfill
SELECT snapshot_id, usable,
       if(usable, count(row_key), NULL) AS panel_rows,
       if(usable, count(loc_id), NULL) AS located_rows,
       max(report_date) AS last_date,
       if(usable, coalesce(sum(confirmed), 0), NULL) AS confirmed,
       if(usable, coalesce(sum(deaths), 0), NULL) AS deaths,
       if(usable, coalesce(sum(recovered), 0), NULL) AS recovered,
       usable AND snapshot_id = max(snapshot_id) OVER (PARTITION BY usable) AS is_live
FROM (SELECT DISTINCT snapshot_id, usable FROM file_headers)
LEFT JOIN snapshot_backfill USING (snapshot_id)
GROUP BY snapshot_id, usable
