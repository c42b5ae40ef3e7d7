-- uses: incident_zones
SELECT *, crime_count / sum(crime_count) OVER (PARTITION BY from_level, to_level, from_value) AS share
FROM (
    SELECT
        a.geography AS from_level, b.geography AS to_level, a.zone AS from_value, b.zone AS to_value,
        count(*) AS crime_count
    FROM incident_zones a
    JOIN incident_zones b ON b.crime_id = a.crime_id AND b.geography <> a.geography
    GROUP BY ALL
)
