-- uses: incidents
SELECT
    year,
    district,
    count(*) AS crime_count,
    count(*) FILTER (arrest) AS arrest_count,
    sum(city_rate) AS expected_arrests,
    arrest_count / nullif(expected_arrests, 0) AS arrest_ratio
FROM (
    SELECT *, avg(if(arrest, 1, 0)) OVER (PARTITION BY year, iucr) AS city_rate FROM incidents WHERE iucr IS NOT NULL
)
GROUP BY year, district
