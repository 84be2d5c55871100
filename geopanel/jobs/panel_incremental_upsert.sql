-- uses: case_panel_merge
SELECT * FROM case_panel_merge
