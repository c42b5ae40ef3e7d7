-- uses: stg_crimes
SELECT crime_id, location_description, md5(ifnull(location_description, '__UNKNOWN__')) AS location_type_key
FROM stg_crimes
