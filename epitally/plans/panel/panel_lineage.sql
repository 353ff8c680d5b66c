-- uses: wide_cells AS cells, lineage_of_cells
SELECT * EXCLUDE (snapshot_id, place) FROM lineage_of_cells
