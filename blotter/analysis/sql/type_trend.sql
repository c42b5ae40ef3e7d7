-- uses: fct_crime_types_cumulative, dim_month, dim_crime_type
WITH series AS (
    SELECT month_key, first_day_of_month AS first_day, iucr, crime_count
    FROM fct_crime_types_cumulative
    JOIN dim_month USING (month_key)
    JOIN dim_crime_type USING (crime_type_key)
)
SELECT
    s.month_key, s.iucr, s.crime_count,
    s.crime_count - m.crime_count AS change_on_month,
    s.crime_count - y.crime_count AS change_on_year
FROM series s
LEFT JOIN series m ON m.iucr = s.iucr AND m.first_day = s.first_day - INTERVAL 1 MONTH
LEFT JOIN series y ON y.iucr = s.iucr AND y.first_day = s.first_day - INTERVAL 1 YEAR
