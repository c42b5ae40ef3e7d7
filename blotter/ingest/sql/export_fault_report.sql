-- uses: export_fields, export_values, value_faults
SELECT export_id, line_id, column_name, raw_value, fault FROM value_faults
UNION ALL
SELECT export_id, line_id, 'id', NULL, 'missing' FROM export_fields WHERE id IS NULL
UNION ALL
SELECT f.export_id, f.line_id, 'id', f.id, 'repeated'
FROM export_fields f
JOIN export_values v ON v.line_id = f.line_id
QUALIFY count(v.id) OVER (PARTITION BY v.export_id, v.id) > 1
