-- The fields that are malformed or too long, with their position in the record.
-- uses: export_fields, export_values
WITH fields AS (
    SELECT
        export_id,
        line_id,
        unnest(range(21)) AS position,
        unnest([
            'id', 'case_number', 'crime_date', 'block', 'iucr', 'primary_type', 'description',
            'location_description', 'arrest', 'domestic', 'beat', 'district', 'ward', 'community_area',
            'fbi_code', 'x_coordinate', 'y_coordinate', 'year', 'updated_on', 'latitude', 'longitude'
        ]) AS column_name,
        unnest(raw_values) AS raw_value,
        unnest(typed_values) AS typed_value
    FROM (SELECT export_id, line_id, [*COLUMNS(* EXCLUDE (export_id, line_id))] AS raw_values FROM export_fields)
    JOIN (
        SELECT line_id, [*COLUMNS(* EXCLUDE (line_id))] AS typed_values
        FROM (SELECT line_id, COLUMNS(* EXCLUDE (export_id, line_id))::VARCHAR FROM export_values)
    ) USING (line_id)
)
SELECT export_id, line_id, position, column_name, raw_value, if(typed_value IS NULL, 'malformed', 'too_long') AS fault
FROM fields
WHERE CASE
    WHEN column_name = 'case_number' THEN length(raw_value) > 20
    WHEN column_name = 'block' THEN length(raw_value) > 50
    WHEN column_name = 'primary_type' THEN length(raw_value) > 60
    WHEN column_name = 'description' THEN length(raw_value) > 120
    WHEN column_name = 'location_description' THEN length(raw_value) > 80
    WHEN column_name IN ('iucr', 'beat', 'district', 'fbi_code') THEN length(raw_value) > 10
    WHEN column_name IN ('crime_date', 'updated_on')
        THEN typed_value IS NULL AND NOT regexp_full_match(raw_value, '[[:space:]]*')
    ELSE typed_value IS NULL AND raw_value IS NOT NULL
END
