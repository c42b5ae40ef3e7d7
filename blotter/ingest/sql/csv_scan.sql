-- uses: export_fields, readable_exports
SELECT * EXCLUDE (line_id)
FROM export_fields
SEMI JOIN readable_exports USING (export_id)
