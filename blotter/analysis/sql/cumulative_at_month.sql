-- uses: fct_crime_types_cumulative, dim_month, dim_crime_type
SELECT month_key, primary_type, sum(COLUMNS('^(cumulative|ytd)_'))::BIGINT
FROM fct_crime_types_cumulative
JOIN dim_crime_type USING (crime_type_key)
WHERE month_key = (SELECT month_key FROM dim_month ORDER BY month_key DESC LIMIT 1 OFFSET 1)
GROUP BY month_key, primary_type
