SELECT
    isodow(crime_date)::INTEGER AS day_of_week,
    dayname(crime_date) AS day_name,
    hour(crime_date)::INTEGER AS hour_key,
    strftime(crime_date, '%H:00') AS hour_label,
    count(*) AS crime_count,
    (rank() OVER (PARTITION BY day_of_week ORDER BY count(*) DESC))::INTEGER AS hour_rank
FROM crimes
WHERE hour(crime_date) > 0
GROUP BY day_of_week, day_name, hour_key, hour_label
