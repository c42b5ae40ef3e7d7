-- uses: incidents
SELECT
    month_key,
    community_area_key,
    md5(category) AS crime_category_key,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count
FROM incidents
WHERE iucr IS NOT NULL
GROUP BY ALL
