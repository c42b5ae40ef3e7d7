-- uses: export_values, readable_exports, export_fault_report
SELECT DISTINCT ON (id) * EXCLUDE (export_id, line_id), export_id
FROM export_values
SEMI JOIN readable_exports USING (export_id)
WHERE line_id NOT IN (SELECT line_id FROM export_fault_report)
ORDER BY id, export_id DESC
