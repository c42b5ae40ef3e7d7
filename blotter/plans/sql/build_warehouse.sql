-- uses: quality_report, model_values
SELECT
    model,
    if(model = 'stg_crimes', 'dw_staging', 'dw_marts') AS schema_name,
    if(model = 'stg_crimes', 'view', 'table') AS kind,
    ifnull(rows, 0) AS row_count,
    count(nullif(failures, 0))::INTEGER AS failed_checks
FROM quality_report
LEFT JOIN (SELECT DISTINCT model, count(*) AS rows FROM model_values GROUP BY model, column_name) USING (model)
WHERE model <> 'crimes'
GROUP BY ALL
