-- uses: stg_crimes
SELECT
    crime_id, beat, district, ward, community_area,
    md5(concat(beat, '|', district, '|', ward, '|', community_area)) AS location_key
FROM stg_crimes
