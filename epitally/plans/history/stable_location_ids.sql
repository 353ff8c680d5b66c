-- uses: file_lines
WITH appearances AS (
    SELECT snapshot_id, loc_id, place,
           min(struct_pack(snapshot_id, loc_id)) OVER (PARTITION BY place) AS debut
    FROM file_lines
    WHERE feed = 'confirmed'
)
SELECT snapshot_id, loc_id, dense_rank() OVER (ORDER BY debut) - 1 AS stable_id, place.*,
       debut.snapshot_id AS first_snapshot_id
FROM appearances
