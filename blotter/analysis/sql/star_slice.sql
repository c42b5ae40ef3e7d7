-- uses: incidents
SELECT
    year, day_part, category AS primary_type, district,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count
FROM incidents
WHERE dayname(crime_date) IN ('Saturday', 'Sunday')
    AND strftime(crime_date, '%H:%M') <> '00:00'
    AND iucr IS NOT NULL
    AND block IS NOT NULL
    AND location_description IS NOT NULL
GROUP BY ALL
