-- uses: stg_crimes
SELECT DISTINCT ON (iucr) md5(iucr) AS crime_type_key, iucr, primary_type, description, fbi_code
FROM (
    SELECT *, count(*) OVER (PARTITION BY iucr, primary_type, description, fbi_code) AS uses
    FROM stg_crimes
    WHERE iucr IS NOT NULL
)
ORDER BY iucr, crime_date DESC, uses DESC, primary_type, description, fbi_code
