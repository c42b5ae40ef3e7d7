-- uses: incidents
WITH ranked AS (
    SELECT
        year,
        count(*) AS crimes,
        sum(count(*)) OVER (PARTITION BY year ORDER BY count(*) DESC, block) - count(*) AS in_busier_blocks,
        sum(count(*)) OVER (PARTITION BY year) AS in_all_blocks
    FROM incidents
    WHERE block IS NOT NULL
    GROUP BY year, block
)
SELECT
    year,
    crime_percent,
    count(*) AS blocks,
    count(*) FILTER (100 * in_busier_blocks < crime_percent * in_all_blocks) AS blocks_needed,
    blocks_needed / blocks AS share_of_blocks
FROM (SELECT *, unnest([25, 50, 80]) AS crime_percent FROM ranked)
GROUP BY year, crime_percent
