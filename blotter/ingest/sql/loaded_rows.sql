-- The landing table at the end of each series of loads.
-- uses: load_series, export_verdicts, export_values
SELECT * EXCLUDE (step)
FROM (SELECT series, unnest(arg_max(contents, step)) AS step FROM load_series GROUP BY series)
JOIN (
    SELECT *, 0 AS step FROM crimes
    UNION ALL
    SELECT v.* EXCLUDE (export_id, line_id), step
    FROM export_values v
    JOIN export_verdicts e ON e.export_id = v.export_id
) USING (step)
