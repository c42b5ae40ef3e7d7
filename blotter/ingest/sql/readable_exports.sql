-- The exports whose header has 22 fields.
SELECT export_id
FROM export_files
WHERE len(regexp_extract_all(ltrim(header_line, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),')) = 22
