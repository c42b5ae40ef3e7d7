-- uses: load_series, export_verdicts
WITH sizes AS (SELECT step, records FROM export_verdicts UNION ALL SELECT 0, count(*) FROM crimes)
SELECT
    export_id,
    load_mode,
    status,
    if(status = 'loaded', records, 0) AS rows_loaded,
    (SELECT sum(sizes.records) FROM sizes WHERE list_contains(contents, sizes.step))::BIGINT AS table_rows
FROM load_series
JOIN export_verdicts USING (step)
WHERE series = 'setting'
