-- uses: build_warehouse, build_warehouse of landing_upsert
SELECT
    model,
    model IN (
        'fct_crime_types_cumulative', 'fct_monthly_crime_types', 'fct_crimes', 'dim_month', 'dim_date', 'dim_crime_type'
    ) AS rebuilt,
    if(rebuilt, after.row_count, before.row_count) AS row_count
FROM build_warehouse before
JOIN build_warehouse_of_landing_upsert after USING (model)
WHERE before.kind = 'table'
