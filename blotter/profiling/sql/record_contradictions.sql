SELECT contradiction, records, records / nullif((SELECT count(*) FROM crimes), 0) AS share
FROM (
    UNPIVOT (
        SELECT
            count(*) FILTER (year <> year(crime_date)) AS year_is_not_that_of_date,
            count(*) FILTER (crime_date > updated_on) AS changed_before_it_happened,
            count(*) FILTER (x_coordinate = 0 AND y_coordinate = 0) AS failed_position_lookup,
            count(*) FILTER (
                list_count([x_coordinate, y_coordinate]) = 1 OR list_count([latitude, longitude]) = 1
            ) AS half_a_position,
            count(*) FILTER (ward < 1 OR ward > 50) AS no_such_ward,
            count(*) FILTER (community_area < 0 OR community_area > 77) AS no_such_area
        FROM crimes
    )
    ON COLUMNS(*) INTO NAME contradiction VALUE records
)
