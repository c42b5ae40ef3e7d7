-- uses: stg_crimes
SELECT
    hour(crime_date)::INTEGER AS hour_key,
    md5(iucr) AS crime_type_key,
    isodow(crime_date)::INTEGER AS day_of_week,
    dayname(crime_date) AS day_name,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count
FROM stg_crimes
GROUP BY ALL
