-- uses: incidents
WITH yearly AS (
    SELECT year, community_area_key, category AS primary_type, count(*) AS crime_count
    FROM incidents
    WHERE iucr IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT y.*, if(y.year - 1 IN (SELECT year FROM incidents), ifnull(p.crime_count, 0), NULL) AS previous_count
    FROM yearly y
    LEFT JOIN yearly p
        ON p.year = y.year - 1
        AND p.community_area_key = y.community_area_key
        AND p.primary_type IS NOT DISTINCT FROM y.primary_type
)
SELECT *, crime_count - previous_count AS count_change, count_change / nullif(previous_count, 0) AS growth
FROM compared
