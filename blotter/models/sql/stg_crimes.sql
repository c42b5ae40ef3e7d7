-- The dated records with cleaned text.
SELECT
    id AS crime_id,
    * EXCLUDE (id) REPLACE (
        case_number.trim(' ').nullif('') AS case_number,
        block.trim(' ').nullif('') AS block,
        iucr.trim(' ').nullif('') AS iucr,
        primary_type.trim(' ').nullif('').upper() AS primary_type,
        description.trim(' ').nullif('').upper() AS description,
        location_description.trim(' ').nullif('').upper() AS location_description,
        beat.trim(' ').nullif('') AS beat,
        district.trim(' ').nullif('') AS district,
        fbi_code.trim(' ').nullif('') AS fbi_code
    ),
    strftime(crime_date, '%Y%m%d')::INTEGER AS date_key
FROM crimes
WHERE crime_date IS NOT NULL
