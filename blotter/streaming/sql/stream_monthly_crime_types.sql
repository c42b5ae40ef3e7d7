-- uses: fct_monthly_crime_types of newest_messages
SELECT * FROM fct_monthly_crime_types_of_newest_messages
