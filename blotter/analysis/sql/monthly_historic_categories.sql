-- uses: incidents, dim_crime_type_history
SELECT
    month_key, h.primary_type AS historic_type, category AS current_type,
    count(*) AS crime_count,
    count(nullif(arrest, false)) AS arrest_count,
    count(nullif(domestic, false)) AS domestic_count
FROM incidents i
JOIN dim_crime_type_history h
    ON h.iucr = i.iucr AND month_key >= valid_from_month AND (is_current OR month_key < valid_to_month)
GROUP BY ALL
