-- uses: rollup_totals
SELECT * FROM rollup_totals WHERE model = 'fct_monthly_area_crimes'
