-- uses: incidents, dim_month, dim_crime_type
WITH grid AS (
    SELECT unnest((SELECT list(month_key) FROM dim_month)) AS month_key, primary_type
    FROM (SELECT DISTINCT primary_type FROM dim_crime_type)
),
cells AS (
    SELECT
        month_key,
        category,
        count(*) AS crime_count,
        count(DISTINCT community_area_key) FILTER (community_area_key NOT IN (0, -1)) AS known_areas,
        count_if(community_area_key IN (0, -1))::BIGINT AS unknown_area_crimes
    FROM incidents
    WHERE iucr IS NOT NULL
    GROUP BY ALL
)
SELECT
    g.*,
    crime_count,
    (sum(ifnull(crime_count, 0)) OVER (PARTITION BY primary_type ORDER BY g.month_key))::BIGINT
        AS cumulative_crime_count,
    known_areas,
    unknown_area_crimes
FROM grid g
LEFT JOIN cells c ON c.month_key = g.month_key AND c.category IS NOT DISTINCT FROM g.primary_type
