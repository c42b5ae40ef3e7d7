-- uses: stg_crimes, stg_crimes of landing_upsert
SELECT md5(iucr) AS crime_type_key, sum(before)::BIGINT AS cumulative_crime_count, sum(after)::BIGINT AS crime_count
FROM (
    SELECT iucr, 1 AS before FROM stg_crimes WHERE iucr IS NOT NULL
    UNION ALL BY NAME
    SELECT iucr, 1 AS after FROM stg_crimes_of_landing_upsert
)
GROUP BY iucr
HAVING count(before) <> count(after)
