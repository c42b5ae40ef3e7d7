-- The models that read each model directly.
FROM (
    VALUES
        ('stg_crimes', ['dim_date', 'dim_crime_type', 'dim_location', 'dim_location_type', 'dim_block']),
        ('stg_crimes', ['dim_community_area', 'fct_crimes']),
        ('dim_time_of_day', ['dim_hour']),
        ('dim_date', ['dim_month', 'fct_hourly_crime_profile']),
        ('dim_crime_type', ['dim_crime_category', 'fct_crime_types_cumulative', 'fct_monthly_area_crimes']),
        ('dim_location', ['fct_monthly_area_crimes']),
        ('dim_month', ['fct_crime_types_cumulative']),
        ('fct_crimes', ['fct_monthly_crime_types', 'fct_monthly_area_crimes', 'fct_hourly_crime_profile']),
        ('fct_crimes', ['fct_block_location_profile']),
        ('fct_monthly_crime_types', ['fct_crime_types_cumulative'])
) AS readers(input, models)
