-- One row for each incident and geography in which it has a zone.
-- uses: stg_crimes
UNPIVOT (
    SELECT crime_id, block, year(crime_date)::INTEGER AS year, COLUMNS('^(beat|district|ward|community_area)$')::TEXT
    FROM stg_crimes
) ON beat, district, ward, community_area INTO NAME geography VALUE zone
