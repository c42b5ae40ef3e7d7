-- uses: incidents
SELECT
    grouping(year, category, community_area_key, day_part)::INTEGER AS totalled,
    year, category AS primary_type, community_area_key, day_part,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count
FROM incidents
GROUP BY CUBE (year, category, community_area_key, day_part)
HAVING count(*) > 0
