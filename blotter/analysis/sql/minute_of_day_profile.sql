-- uses: dim_time_of_day, fct_crimes
SELECT
    t.*,
    count(crime_id) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count
FROM dim_time_of_day t
LEFT JOIN fct_crimes f ON f.time_key = t.time_key
GROUP BY ALL
