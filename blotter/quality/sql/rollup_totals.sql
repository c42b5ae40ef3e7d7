-- The incidents that each rollup accounts for, next to those of the atomic fact.
-- uses: fct_crimes, fct_monthly_crime_types, fct_monthly_area_crimes, fct_hourly_crime_profile
-- uses: fct_block_location_profile
SELECT
    model,
    ifnull(crimes, 0)::BIGINT AS rollup_crimes,
    (SELECT count(*) FROM fct_crimes) AS atomic_crimes,
    ifnull(crimes, 0) = (SELECT count(*) FROM fct_crimes) AS reconciles
FROM (
    SELECT 'fct_monthly_crime_types' AS model, sum(crime_count) AS crimes FROM fct_monthly_crime_types
    UNION ALL SELECT 'fct_monthly_area_crimes', sum(crime_count) FROM fct_monthly_area_crimes
    UNION ALL SELECT 'fct_hourly_crime_profile', sum(crime_count) FROM fct_hourly_crime_profile
    UNION ALL SELECT 'fct_block_location_profile', sum(crime_count) FROM fct_block_location_profile
)
