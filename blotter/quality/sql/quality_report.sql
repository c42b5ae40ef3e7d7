-- uses: model_values, rollup_totals
WITH identifiers(model, columns) AS (
    VALUES
        ('crimes', ['id']), ('stg_crimes', ['crime_id']), ('fct_crimes', ['crime_id']), ('dim_date', ['date_key']),
        ('dim_month', ['month_key']), ('dim_time_of_day', ['time_key']), ('dim_hour', ['hour_key']),
        ('dim_crime_type', ['crime_type_key', 'iucr']), ('dim_crime_category', ['crime_category_key', 'primary_type']),
        ('dim_location', ['location_key']), ('dim_location_type', ['location_type_key']),
        ('dim_block', ['block_key', 'block']), ('dim_community_area', ['community_area_key'])
),
foreign_keys(model, columns) AS (
    VALUES
        ('fct_crimes', ['date_key', 'time_key', 'crime_type_key', 'location_key', 'location_type_key', 'block_key']),
        ('fct_monthly_crime_types', ['month_key', 'crime_type_key']),
        ('fct_crime_types_cumulative', ['month_key', 'crime_type_key']),
        ('fct_monthly_area_crimes', ['month_key', 'community_area_key', 'crime_category_key']),
        ('fct_hourly_crime_profile', ['hour_key', 'crime_type_key']),
        ('fct_block_location_profile', ['block_key', 'location_type_key'])
),
declared AS (
    SELECT model, 'unique' AS check_name, unnest(columns) AS column_name FROM identifiers
    UNION SELECT model, 'not_null', unnest(columns) FROM identifiers
    UNION SELECT 'stg_crimes', 'not_null', unnest(['crime_date', 'date_key'])
    UNION SELECT model, 'relationships', unnest(columns) FROM foreign_keys
    UNION SELECT model, 'not_null', unnest(columns) FROM foreign_keys
    EXCEPT SELECT 'fct_crimes', 'not_null', 'crime_type_key'
),
violations AS (
    SELECT model, 'not_null' AS check_name, column_name FROM model_values WHERE value IS NULL
    UNION ALL
    SELECT model, 'unique', column_name FROM model_values GROUP BY model, column_name, value HAVING count(value) > 1
    UNION ALL
    SELECT model, 'relationships', column_name
    FROM model_values
    ANTI JOIN (SELECT column_name, value FROM model_values WHERE model LIKE 'dim%') USING (column_name, value)
    WHERE value IS NOT NULL
),
balance AS (
    SELECT crime_type_key, -1 AS crimes FROM fct_crimes
    UNION ALL
    SELECT crime_type_key, cumulative_crime_count FROM fct_crime_types_cumulative
    QUALIFY month_key = max(month_key) OVER ()
)
SELECT d.*, count(v.model) AS failures
FROM declared d
LEFT JOIN violations v ON (v.model, v.check_name, v.column_name) = (d.model, d.check_name, d.column_name)
GROUP BY ALL
UNION ALL
SELECT model, 'reconciles', '*', (NOT reconciles)::BIGINT FROM rollup_totals
UNION ALL
SELECT 'fct_monthly_crime_types', 'grain', '*', count(*)
FROM (SELECT 1 FROM fct_monthly_crime_types GROUP BY month_key, crime_type_key HAVING count(*) > 1)
UNION ALL
SELECT 'fct_block_location_profile', 'shares', '*', count(*)
FROM (
    SELECT 1 FROM fct_block_location_profile GROUP BY block_key HAVING sum(share_of_block) NOT BETWEEN 0.9999 AND 1.0001
)
UNION ALL
SELECT 'fct_crime_types_cumulative', 'grand_total', '*', count(*)
FROM (SELECT 1 FROM balance GROUP BY crime_type_key HAVING sum(crimes) <> 0)
