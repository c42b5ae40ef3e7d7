WITH sightings AS (
    SELECT trim(block, ' ') AS block, crime_date, id
    FROM crime_updates
    WHERE trim(block, ' ') <> '' AND crime_date IS NOT NULL
),
gaps AS (
    SELECT
        *,
        crime_date > lag(crime_date) OVER (PARTITION BY block ORDER BY crime_date) + INTERVAL 72 HOURS AS after_gap
    FROM sightings
)
SELECT block, min(crime_date) AS first_at, max(crime_date) AS last_at, count(DISTINCT id) AS reported
FROM (SELECT *, count(nullif(after_gap, false)) OVER (PARTITION BY block ORDER BY crime_date) AS run FROM gaps)
GROUP BY block, run
HAVING reported >= 3
