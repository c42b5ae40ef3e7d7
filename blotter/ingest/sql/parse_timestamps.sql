-- uses: export_values, readable_exports, value_faults
SELECT
    line_id, crime_date, updated_on,
    line_id IN (SELECT line_id FROM value_faults WHERE column_name IN ('crime_date', 'updated_on')) AS is_malformed
FROM export_values
SEMI JOIN readable_exports USING (export_id)
