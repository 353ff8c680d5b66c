-- uses: daily_panel
SELECT * FROM daily_panel
