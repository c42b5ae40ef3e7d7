-- uses: build_warehouse, model_readers
WITH RECURSIVE unusable(model, is_skipped) AS (
    SELECT model, false FROM build_warehouse WHERE failed_checks > 0
    UNION
    SELECT unnest(models), true FROM unusable JOIN model_readers ON input = model
)
SELECT
    model,
    CASE WHEN is_skipped THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'ok' END AS status,
    if(is_skipped, NULL, row_count) AS row_count,
    if(is_skipped, NULL, failed_checks) AS failed_checks
FROM build_warehouse
LEFT JOIN (SELECT * FROM unusable WHERE is_skipped) USING (model)
