-- uses: file_cells AS cells, panel_of_cells
SELECT * FROM panel_of_cells
