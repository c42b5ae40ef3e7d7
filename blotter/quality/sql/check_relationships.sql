-- uses: model_values, fct_crimes of feed_versions
SELECT column_name, value AS key_value, count(*) AS orphan_rows, min(crime_id) AS first_crime_id
FROM (
    UNPIVOT (SELECT crime_id, COLUMNS('_key$')::TEXT FROM fct_crimes_of_feed_versions)
    ON COLUMNS('_key$') INTO NAME column_name VALUE value
)
ANTI JOIN (SELECT column_name, value FROM model_values WHERE model LIKE 'dim%') USING (column_name, value)
GROUP BY ALL
