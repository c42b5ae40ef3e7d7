-- uses: fct_block_location_profile
SELECT min_crimes, count(modal) AS blocks, avg(modal) AS mean_modal_share
FROM (VALUES (1), (100)) AS thresholds(min_crimes)
LEFT JOIN (
    SELECT max(share_of_block) AS modal, sum(crime_count) AS crimes
    FROM fct_block_location_profile
    WHERE block_key IS NOT NULL
    GROUP BY block_key
) ON crimes >= min_crimes
GROUP BY min_crimes
