SELECT
    crime_date::DATE - days_back::INTEGER AS window_start,
    nullif(trim(district, ' '), '') AS district,
    count(DISTINCT id) AS reported,
    count(DISTINCT id) FILTER (arrest) AS with_arrest
FROM (SELECT *, unnest(range(7)) AS days_back FROM crime_updates WHERE crime_date IS NOT NULL)
GROUP BY ALL
