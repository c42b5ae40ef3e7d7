-- uses: incidents
WITH used AS (
    SELECT crime_id, category, crime_date, x_coordinate::HUGEINT AS x, y_coordinate::HUGEINT AS y
    FROM incidents
    WHERE category IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND (x <> 0 OR y <> 0)
),
pairs AS (
    SELECT a.crime_id, b.crime_date, a.x = b.x AND a.y = b.y AS is_same_spot
    FROM used a
    JOIN used b ON a.category = b.category
        AND b.crime_date < a.crime_date
        AND b.crime_date >= a.crime_date - INTERVAL 168 HOUR
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 660 * 660
)
SELECT
    crime_id,
    category AS primary_type,
    count(is_same_spot) AS forerunners,
    count(*) FILTER (is_same_spot) AS same_spot,
    max(pairs.crime_date) AS last_forerunner_at
FROM used
LEFT JOIN pairs USING (crime_id)
GROUP BY ALL
