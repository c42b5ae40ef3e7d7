-- The two snapshots that need an offence code fall short by exactly the incidents without one.
-- uses: incidents
SELECT
    unnest(['fct_monthly_area_crimes', 'fct_crime_types_cumulative']) AS model,
    month_key,
    -count(*) AS crime_surplus,
    -count(*) FILTER (arrest) AS arrest_surplus,
    -count(*) FILTER (domestic) AS domestic_surplus
FROM incidents
WHERE iucr IS NULL
GROUP BY month_key
