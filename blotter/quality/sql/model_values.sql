-- Every value of every column that has a check, as text.
-- uses: stg_crimes, dim_date, dim_month, dim_time_of_day, dim_hour, dim_crime_type, dim_crime_category
-- uses: dim_location, dim_location_type, dim_block, dim_community_area, fct_crimes, fct_monthly_crime_types
-- uses: fct_crime_types_cumulative, fct_monthly_area_crimes, fct_hourly_crime_profile, fct_block_location_profile
SELECT model, unnest(map_keys(checked)) AS column_name, unnest(map_values(checked)) AS value
FROM (
    SELECT 'crimes' AS model, MAP {'id': id::TEXT} AS checked FROM crimes
    UNION ALL
    SELECT 'stg_crimes', MAP {'crime_id': crime_id::TEXT, 'crime_date': crime_date::TEXT, 'date_key': date_key::TEXT}
    FROM stg_crimes
    UNION ALL SELECT 'dim_date', MAP {'date_key': date_key::TEXT} FROM dim_date
    UNION ALL SELECT 'dim_month', MAP {'month_key': month_key::TEXT} FROM dim_month
    UNION ALL SELECT 'dim_time_of_day', MAP {'time_key': time_key::TEXT} FROM dim_time_of_day
    UNION ALL SELECT 'dim_hour', MAP {'hour_key': hour_key::TEXT} FROM dim_hour
    UNION ALL SELECT 'dim_crime_type', MAP {'crime_type_key': crime_type_key, 'iucr': iucr} FROM dim_crime_type
    UNION ALL
    SELECT 'dim_crime_category', MAP {'crime_category_key': crime_category_key, 'primary_type': primary_type}
    FROM dim_crime_category
    UNION ALL SELECT 'dim_location', MAP {'location_key': location_key} FROM dim_location
    UNION ALL SELECT 'dim_location_type', MAP {'location_type_key': location_type_key} FROM dim_location_type
    UNION ALL SELECT 'dim_block', MAP {'block_key': block_key, 'block': block} FROM dim_block
    UNION ALL
    SELECT 'dim_community_area', MAP {'community_area_key': community_area_key::TEXT} FROM dim_community_area
    UNION ALL
    SELECT 'fct_crimes', MAP {
        'crime_id': crime_id::TEXT, 'date_key': date_key::TEXT, 'time_key': time_key::TEXT,
        'crime_type_key': crime_type_key, 'location_key': location_key, 'location_type_key': location_type_key,
        'block_key': block_key
    }
    FROM fct_crimes
    UNION ALL
    SELECT 'fct_monthly_crime_types', MAP {'month_key': month_key::TEXT, 'crime_type_key': crime_type_key}
    FROM fct_monthly_crime_types
    UNION ALL
    SELECT 'fct_crime_types_cumulative', MAP {'month_key': month_key::TEXT, 'crime_type_key': crime_type_key}
    FROM fct_crime_types_cumulative
    UNION ALL
    SELECT 'fct_monthly_area_crimes', MAP {
        'month_key': month_key::TEXT, 'community_area_key': community_area_key::TEXT,
        'crime_category_key': crime_category_key
    }
    FROM fct_monthly_area_crimes
    UNION ALL
    SELECT 'fct_hourly_crime_profile', MAP {'hour_key': hour_key::TEXT, 'crime_type_key': crime_type_key}
    FROM fct_hourly_crime_profile
    UNION ALL
    SELECT 'fct_block_location_profile', MAP {'block_key': block_key, 'location_type_key': location_type_key}
    FROM fct_block_location_profile
)
