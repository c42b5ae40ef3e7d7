-- Each archived line in the landing types, with null for what does not convert.
-- uses: export_fields
WITH stripped AS (
    SELECT line_id, upper(trim(COLUMNS(* EXCLUDE (export_id, line_id)), E' \t\n\f\r' || chr(11))) FROM export_fields
),
well_formed AS (
    SELECT
        line_id,
        regexp_extract(COLUMNS('^(id|ward|community_area|._coordinate|year)$'), '^[+-]?\d+$'),
        regexp_extract(COLUMNS('itude$'), '^[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?$'),
        regexp_extract(COLUMNS('crime_date|updated_on'), '^\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d?:\d\d? [AP]M$'),
        list_position(
            ['FALSE', 'F', 'NO', 'N', 'OFF', '0', 'TRUE', 'T', 'YES', 'Y', 'ON', '1'], COLUMNS('arrest|domestic')
        )
    FROM stripped
)
SELECT
    f.* REPLACE (
        try_cast(w.id AS BIGINT) AS id,
        if(w.crime_date LIKE '%/0000 %', NULL, try_strptime(w.crime_date, '%m/%d/%Y %I:%M:%S %p')) AS crime_date,
        w.arrest > 6 AS arrest,
        w.domestic > 6 AS domestic,
        try_cast(w.ward AS SMALLINT) AS ward,
        try_cast(w.community_area AS SMALLINT) AS community_area,
        try_cast(w.x_coordinate AS INTEGER) AS x_coordinate,
        try_cast(w.y_coordinate AS INTEGER) AS y_coordinate,
        try_cast(w.year AS SMALLINT) AS year,
        if(w.updated_on LIKE '%/0000 %', NULL, try_strptime(w.updated_on, '%m/%d/%Y %I:%M:%S %p')) AS updated_on,
        try_cast(round(try_cast(w.latitude AS DECIMAL(38, 24)), 6) AS DECIMAL(9, 6)) AS latitude,
        try_cast(round(try_cast(w.longitude AS DECIMAL(38, 24)), 6) AS DECIMAL(9, 6)) AS longitude
    )
FROM export_fields f
JOIN well_formed w ON w.line_id = f.line_id
