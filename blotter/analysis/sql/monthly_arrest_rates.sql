-- uses: incidents
SELECT
    month_key,
    category AS primary_type,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count,
    arrest_count / crime_count AS arrest_rate
FROM incidents
WHERE iucr IS NOT NULL
GROUP BY month_key, category
