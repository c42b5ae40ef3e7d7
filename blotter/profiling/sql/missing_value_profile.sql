-- uses: stg_crimes
SELECT measure_name, crime_count, crime_count / (SELECT nullif(count(*), 0) FROM stg_crimes) AS share
FROM (
    UNPIVOT (
        SELECT
            count(*) - count(community_area) AS null_area,
            count(*) FILTER (community_area = 0) AS zero_area,
            count(*) - count(location_description) AS null_place_type,
            count(*) FILTER (location_description = 'OTHER') AS other_place_type,
            count(*) FILTER (crime_date::TIME < TIME '00:01:00') AS midnight_minute,
            count(*) FILTER (crime_date::TIME < TIME '01:00:00') AS midnight_hour
        FROM stg_crimes
    ) ON COLUMNS(*) INTO NAME measure_name VALUE crime_count
)
