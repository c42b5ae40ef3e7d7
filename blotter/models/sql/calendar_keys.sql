-- uses: stg_crimes
SELECT
    crime_id,
    date_key,
    strftime(crime_date, '%H%M')::INTEGER AS time_key,
    strftime(crime_date, '%Y%m')::INTEGER AS month_key,
    hour(crime_date)::INTEGER AS hour_key
FROM stg_crimes
