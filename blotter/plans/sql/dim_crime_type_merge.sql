-- uses: dim_crime_type, dim_crime_type of landing_upsert
SELECT
    md5(iucr) AS crime_type_key,
    iucr,
    CASE
        WHEN before.crime_type_key IS NULL THEN 'inserted'
        WHEN after.crime_type_key IS NULL THEN 'removed'
        WHEN before IS NOT DISTINCT FROM after THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind,
    after.primary_type,
    after.description,
    after.fbi_code,
    before.primary_type AS old_primary_type
FROM dim_crime_type before
FULL JOIN dim_crime_type_of_landing_upsert after USING (iucr)
