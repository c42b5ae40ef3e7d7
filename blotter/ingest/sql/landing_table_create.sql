WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM crimes) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
),
described AS (
    SELECT (row_number() OVER ())::INTEGER AS ordinal, column_name, column_type FROM (DESCRIBE crimes)
)
SELECT
    ordinal,
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type)
    END AS data_type,
    (SELECT count(*) FROM crimes) AS table_rows,
    filled_rows
FROM described
JOIN filled USING (column_name)
