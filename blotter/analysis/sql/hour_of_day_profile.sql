-- uses: dim_hour, incidents
SELECT
    h.*,
    count(crime_id) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count
FROM dim_hour h
LEFT JOIN incidents i ON i.hour_key = h.hour_key
GROUP BY ALL
