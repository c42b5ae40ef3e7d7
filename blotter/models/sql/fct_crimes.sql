-- uses: stg_crimes
SELECT
    crime_id, case_number, crime_date, date_key,
    strftime(crime_date, '%H%M')::INTEGER AS time_key,
    md5(iucr) AS crime_type_key,
    md5(concat(beat, '|', district, '|', ward, '|', community_area)) AS location_key,
    md5(ifnull(location_description, '__UNKNOWN__')) AS location_type_key,
    md5(block) AS block_key,
    arrest, domestic, latitude, longitude,
    1 AS is_crime
FROM stg_crimes
