-- uses: incidents, dim_crime_type
SELECT
    crime_id, crime_date, year, dayname(crime_date) AS day_name, day_part, iucr, t.primary_type, t.description, block,
    location_description AS location_type, district, community_area, arrest, domestic
FROM incidents
LEFT JOIN dim_crime_type t USING (iucr)
