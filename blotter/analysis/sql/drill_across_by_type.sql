-- uses: incidents
SELECT
    md5(iucr) AS crime_type_key,
    max(crime_date) AS last_seen,
    count(*) AS crime_count,
    count(DISTINCT month_key) AS active_months,
    if(iucr IS NULL, NULL, count_if(year = last_year))::BIGINT AS ytd_crime_count,
    first(hour_key ORDER BY in_hour DESC, hour_key) FILTER (hour_key > 0) AS peak_hour
FROM (SELECT *, count(*) OVER (PARTITION BY iucr, hour_key) AS in_hour, max(year) OVER () AS last_year FROM incidents)
GROUP BY iucr
