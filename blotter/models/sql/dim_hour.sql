-- uses: dim_time_of_day
SELECT
    hour_24 AS hour_key,
    hour_24,
    day_part,
    bool_or(is_midnight_default) AS is_midnight_default,
    min(time_label) AS hour_label
FROM dim_time_of_day
GROUP BY hour_24, day_part
