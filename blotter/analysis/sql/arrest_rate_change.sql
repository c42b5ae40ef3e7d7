-- uses: incidents
WITH yearly AS (
    SELECT year, category, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share, avg(if(arrest, 1, 0)) AS rate
    FROM incidents
    WHERE iucr IS NOT NULL
    GROUP BY year, category
),
overall AS (SELECT year, avg(if(arrest, 1, 0)) AS rate FROM incidents WHERE iucr IS NOT NULL GROUP BY year)
SELECT
    later.year,
    earlier.rate AS previous_rate,
    (
        SELECT sum(now.share * coalesce(before.rate, now.rate))
        FROM yearly now
        LEFT JOIN yearly before ON before.year = now.year - 1 AND before.category IS NOT DISTINCT FROM now.category
        WHERE now.year = later.year
    ) AS rate_from_mix,
    later.rate AS arrest_rate
FROM overall later
JOIN overall earlier ON earlier.year = later.year - 1
