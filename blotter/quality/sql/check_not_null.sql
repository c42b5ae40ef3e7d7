-- uses: stg_crimes
SELECT 'crimes' AS model, 'crime_date' AS column_name, id AS crime_id FROM crimes WHERE crime_date IS NULL
UNION ALL
SELECT 'fct_crimes', 'crime_type_key', crime_id FROM stg_crimes WHERE iucr IS NULL
UNION ALL
SELECT 'fct_crimes', 'block_key', crime_id FROM stg_crimes WHERE block IS NULL
