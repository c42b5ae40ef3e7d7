-- Each export judged on its own, with its place in the order of loading.
-- uses: readable_exports, export_fault_report, value_faults
SELECT
    export_id,
    load_clean,
    row_number() OVER (ORDER BY export_id) AS step,
    (SELECT count(*) FROM export_lines l WHERE l.export_id = f.export_id) AS records,
    CASE
        WHEN export_id NOT IN (SELECT export_id FROM readable_exports) THEN 'bad_header'
        WHEN export_id IN (SELECT export_id FROM value_faults) THEN 'bad_value'
        WHEN export_id IN (SELECT export_id FROM export_fault_report) THEN 'bad_key'
    END AS refusal
FROM export_files f
