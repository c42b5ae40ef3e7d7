-- uses: incidents
WITH judged AS (
    SELECT year, arrest, coalesce(community_area, 0) <> 0 AS has_area, location_description IS NOT NULL AS has_place
    FROM incidents
),
yearly AS (
    SELECT
        year,
        left_out,
        count(*) AS crime_count,
        count(*) FILTER (is_kept) AS kept_count,
        avg(if(arrest, 1, 0)) AS arrest_rate,
        avg(if(arrest, 1, 0)) FILTER (is_kept) AS kept_arrest_rate
    FROM (
        SELECT year, arrest, unnest(['area', 'location_type', 'either']) AS left_out,
            unnest([has_area, has_place, has_area AND has_place]) AS is_kept
        FROM judged
    )
    GROUP BY ALL
)
SELECT
    y.*,
    (y.crime_count - b.crime_count) / b.crime_count AS growth,
    (y.kept_count - b.kept_count) / nullif(b.kept_count, 0) AS kept_growth
FROM yearly y
LEFT JOIN yearly b ON b.year = y.year - 1 AND b.left_out = y.left_out
