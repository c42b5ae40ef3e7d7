-- uses: loaded_rows
SELECT * EXCLUDE (series) FROM loaded_rows WHERE series = 'append'
