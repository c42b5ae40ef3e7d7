-- uses: fct_crimes
SELECT * FROM fct_crimes
