-- uses: incidents, dim_month
WITH cells AS (
    SELECT month_key, community_area_key, category AS primary_type, count(*) AS crime_count
    FROM incidents
    WHERE category IS NOT NULL AND community_area_key NOT IN (0, -1)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        ifnull(sum(crime_count) OVER (
            PARTITION BY community_area_key, primary_type ORDER BY month_key RANGE BETWEEN 100 PRECEDING AND 1 PRECEDING
        ), 0) AS year_before
    FROM cells
)
SELECT * EXCLUDE (year_before), year_before / 12 AS baseline
FROM compared c
WHERE (SELECT count(*) FROM dim_month m WHERE m.month_key BETWEEN c.month_key - 100 AND c.month_key - 1) = 12
    AND crime_count >= 3
    AND 12 * crime_count - year_before > sqrt(108 * year_before)
