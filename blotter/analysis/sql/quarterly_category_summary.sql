-- uses: incidents
SELECT
    *,
    (sum(crime_count) OVER (PARTITION BY primary_type ORDER BY year, quarter))::BIGINT AS cumulative_crime_count,
    (sum(crime_count) OVER (PARTITION BY primary_type, year ORDER BY quarter))::BIGINT AS ytd_crime_count
FROM (
    SELECT
        year,
        quarter(crime_date)::INTEGER AS quarter,
        category AS primary_type,
        count(*) AS crime_count,
        count(nullif(arrest, false)) AS arrest_count,
        count(nullif(domestic, false)) AS domestic_count,
        arrest_count / crime_count AS arrest_rate,
        count(DISTINCT block) AS distinct_blocks
    FROM incidents
    WHERE iucr IS NOT NULL
    GROUP BY year, quarter, category
)
