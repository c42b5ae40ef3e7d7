-- uses: stg_crimes, dim_crime_type
SELECT
    s.*,
    [s.primary_type, s.description, s.fbi_code]
        IS NOT DISTINCT FROM [t.primary_type, t.description, t.fbi_code] AS is_current
FROM (
    SELECT
        iucr, primary_type, description, fbi_code,
        count(*) AS crime_count, min(crime_date) AS first_seen, max(crime_date) AS last_seen
    FROM stg_crimes
    GROUP BY ALL
) s
JOIN dim_crime_type t ON t.iucr = s.iucr
QUALIFY count(*) OVER (PARTITION BY s.iucr) > 1
