-- The landing table that the exports alone make, each loaded as its setting says.
-- uses: loaded_rows of empty_landing
SELECT * EXCLUDE (series) FROM loaded_rows_of_empty_landing WHERE series = 'setting'
