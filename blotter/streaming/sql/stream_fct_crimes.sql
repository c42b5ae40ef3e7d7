-- uses: fct_crimes of landing_upsert
SELECT * FROM fct_crimes_of_landing_upsert
