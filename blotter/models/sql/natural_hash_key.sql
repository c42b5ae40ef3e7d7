-- uses: stg_crimes
SELECT crime_id, iucr, block, md5(iucr) AS crime_type_key, md5(block) AS block_key
FROM stg_crimes
