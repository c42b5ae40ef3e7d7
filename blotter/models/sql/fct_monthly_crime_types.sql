-- uses: stg_crimes
SELECT
    date_key // 100 AS month_key,
    md5(iucr) AS crime_type_key,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count,
    count(DISTINCT block) AS distinct_blocks
FROM stg_crimes
GROUP BY ALL
