-- uses: stg_crimes
SELECT DISTINCT
    date_key,
    crime_date::DATE AS full_date,
    year(crime_date)::INTEGER AS year,
    quarter(crime_date)::INTEGER AS quarter,
    month(crime_date)::INTEGER AS month,
    monthname(crime_date) AS month_name,
    day(crime_date)::INTEGER AS day_of_month,
    isodow(crime_date)::INTEGER AS day_of_week,
    dayname(crime_date) AS day_name,
    isodow(crime_date) > 5 AS is_weekend
FROM stg_crimes
