-- uses: landing_upsert, fct_monthly_crime_types of landing_upsert
SELECT
    *,
    month_key IN (
        SELECT strftime(crime_date, '%Y%m')::INTEGER
        FROM (FROM crimes UNION ALL BY NAME FROM landing_upsert)
        WHERE crime_date IS NOT NULL AND id IN (SELECT id FROM landing_upsert WHERE update_id IS NOT NULL)
    ) AS touched
FROM fct_monthly_crime_types_of_landing_upsert
