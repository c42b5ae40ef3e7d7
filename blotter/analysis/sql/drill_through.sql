-- uses: incidents
SELECT crime_id, month_key, iucr, cell_crime_count, case_number, crime_date, block, arrest
FROM (SELECT *, count(*) OVER (PARTITION BY iucr, month_key) AS cell_crime_count FROM incidents WHERE iucr IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY iucr ORDER BY cell_crime_count DESC, month_key) = 1
