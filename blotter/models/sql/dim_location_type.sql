-- uses: stg_crimes
SELECT md5(ifnull(place, '__UNKNOWN__')) AS location_type_key, place AS location_type, place IS NULL AS is_unknown
FROM (SELECT location_description AS place FROM stg_crimes UNION SELECT NULL)
