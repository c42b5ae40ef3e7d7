-- uses: fct_crimes
SELECT crime_id, date_key, time_key, unhex(COLUMNS('^(crime_type|location|location_type|block)_key$'))
FROM fct_crimes
