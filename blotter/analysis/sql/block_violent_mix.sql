-- uses: classed_incidents
SELECT
    block,
    count(*) AS crime_count,
    count_if(crime_class = 'violent')::BIGINT AS violent_count,
    violent_count / crime_count AS violent_share,
    violent_share / (SELECT nullif(count_if(crime_class = 'violent'), 0) / count(*) FROM classed_incidents) AS mix_ratio
FROM classed_incidents
WHERE block IS NOT NULL
GROUP BY block
HAVING count(*) >= 100
