-- uses: stg_crimes
SELECT
    (dense_rank() OVER (ORDER BY block_crime_count DESC, block))::INTEGER AS block_rank,
    (row_number() OVER (PARTITION BY block ORDER BY crime_count DESC, location_type))::INTEGER AS place_rank,
    *,
    ((crime_count * 2000000 + block_crime_count) // (2 * block_crime_count) * 0.000001)::DECIMAL(7, 6)
        AS share_of_block
FROM (
    SELECT DISTINCT
        block,
        location_description AS location_type,
        count(*) OVER (PARTITION BY block, location_description) AS crime_count,
        count(*) OVER (PARTITION BY block) AS block_crime_count
    FROM stg_crimes
    WHERE block IS NOT NULL
)
QUALIFY block_rank <= 10 AND place_rank <= 5
