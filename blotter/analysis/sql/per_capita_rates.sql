-- uses: incidents
SELECT
    c.*,
    p.census_year::INTEGER AS census_year,
    p.population,
    if(p.population > 0, c.crime_count * 100000 / p.population, NULL) AS rate_per_100k
FROM (
    SELECT year, community_area::INTEGER AS community_area, count(*) AS crime_count
    FROM incidents
    WHERE community_area <> 0
    GROUP BY ALL
) c
ASOF LEFT JOIN area_population p ON p.community_area = c.community_area AND c.year >= p.census_year
