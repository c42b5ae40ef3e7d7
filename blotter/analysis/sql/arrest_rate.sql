-- uses: incidents
SELECT
    grain, period, primary_type,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    arrest_count / crime_count AS arrest_rate
FROM (
    SELECT
        unnest(['month', 'year', 'category', 'all']) AS grain,
        unnest([month_key, year, NULL, NULL]) AS period,
        unnest([category, category, category, NULL]) AS primary_type,
        arrest
    FROM incidents
    WHERE iucr IS NOT NULL
)
GROUP BY grain, period, primary_type
