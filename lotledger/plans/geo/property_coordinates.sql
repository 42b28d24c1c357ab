-- uses: located_panel
SELECT * EXCLUDE adjusted_2023 FROM located_panel
