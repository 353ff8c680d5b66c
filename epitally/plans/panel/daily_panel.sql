-- uses: wide_cells AS cells, panel_of_cells
SELECT * EXCLUDE (snapshot_id) FROM panel_of_cells
