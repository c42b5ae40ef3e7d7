-- uses: incidents
SELECT
    category AS primary_type,
    count(*) AS crime_count,
    count(*) FILTER (strftime(crime_date, '%H:%M') = '00:00') AS at_midnight,
    count(*) FILTER (strftime(crime_date, '%H:%M') IN ('23:00', '01:00')) / 2 AS expected,
    greatest(at_midnight - expected, 0) / crime_count AS unknown_time_share
FROM incidents
GROUP BY category
