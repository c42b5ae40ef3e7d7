-- Every incident without a lower neighbour floods all that it can reach, and each keeps the lowest flood.
-- uses: stg_crimes
WITH RECURSIVE links AS (
    SELECT crime_id, min(crime_id) OVER (PARTITION BY case_number) AS neighbour
    FROM stg_crimes
    WHERE case_number IS NOT NULL
    UNION
    SELECT crime_id, min(crime_id) OVER (PARTITION BY crime_date, block, iucr)
    FROM stg_crimes
    WHERE block IS NOT NULL AND iucr IS NOT NULL
),
both_ways AS (
    SELECT unnest([crime_id, neighbour]) AS crime_id, unnest([links.neighbour, links.crime_id]) AS neighbour
    FROM links
    WHERE links.crime_id <> links.neighbour
),
reached(origin, crime_id) AS (
    SELECT crime_id, crime_id FROM both_ways GROUP BY crime_id HAVING min(neighbour) > crime_id
    UNION
    SELECT origin, neighbour FROM reached JOIN both_ways USING (crime_id)
)
SELECT crime_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY crime_id
