-- uses: fct_crimes
SELECT
    *,
    ((crime_count * 2000000 + block_crime_count) // (2 * block_crime_count) * 0.000001)::DECIMAL(7, 6)
        AS share_of_block
FROM (
    SELECT DISTINCT
        block_key,
        location_type_key,
        count(*) OVER (PARTITION BY block_key, location_type_key) AS crime_count,
        count(*) OVER (PARTITION BY block_key) AS block_crime_count
    FROM fct_crimes
)
