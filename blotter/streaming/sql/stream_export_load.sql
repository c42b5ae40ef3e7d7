-- uses: export_values, export_verdicts
SELECT * EXCLUDE (line_id)
FROM export_values
WHERE export_id IN (SELECT export_id FROM export_verdicts WHERE refusal IS NULL)
