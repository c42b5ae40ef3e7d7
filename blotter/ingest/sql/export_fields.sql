-- Each archived line with its 21 fields as text.
SELECT
    export_id, line_id,
    f[1] AS id, f[2] AS case_number, f[3] AS crime_date, f[4] AS block, f[5] AS iucr, f[6] AS primary_type,
    f[7] AS description, f[8] AS location_description, f[9] AS arrest, f[10] AS domestic, f[11] AS beat,
    f[12] AS district, f[13] AS ward, f[14] AS community_area, f[15] AS fbi_code, f[16] AS x_coordinate,
    f[17] AS y_coordinate, f[18] AS year, f[19] AS updated_on, f[20] AS latitude, f[21] AS longitude
FROM (
    SELECT
        *,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
    FROM export_lines
)
