-- Each incident with its calendar attributes, its area key and its code's current category.
-- uses: stg_crimes, dim_crime_type
SELECT
    s.* EXCLUDE (year),
    year(s.crime_date)::INTEGER AS year,
    s.date_key // 100 AS month_key,
    hour(s.crime_date)::INTEGER AS hour_key,
    ['LATE NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][hour(s.crime_date) // 6 + 1] AS day_part,
    coalesce(s.community_area, -1)::INTEGER AS community_area_key,
    t.primary_type AS category
FROM stg_crimes s
LEFT JOIN dim_crime_type t ON t.iucr = s.iucr
