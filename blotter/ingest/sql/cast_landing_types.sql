-- uses: export_values, readable_exports, value_faults
SELECT * EXCLUDE (export_id)
FROM export_values
SEMI JOIN readable_exports USING (export_id)
LEFT JOIN (
    SELECT line_id, string_agg(column_name || ': ' || fault, '; ' ORDER BY position) AS faults
    FROM value_faults
    GROUP BY line_id
) USING (line_id)
