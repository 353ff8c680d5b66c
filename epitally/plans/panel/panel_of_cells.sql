-- The panel of each snapshot in `cells`.
-- uses: lineage_of_cells
SELECT snapshot_id, place.*, report_date, loc_id, row_key,
       coalesce(confirmed_diff, confirmed_total) AS confirmed,
       coalesce(deaths_diff, deaths_total) AS deaths,
       coalesce(recovered_diff, recovered_total) AS recovered
FROM lineage_of_cells
