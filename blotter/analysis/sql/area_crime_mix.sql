-- uses: classed_incidents
SELECT
    community_area_key,
    count(*) AS crime_count,
    count_if(crime_class = 'violent')::BIGINT AS violent_count,
    count_if(crime_class = 'property')::BIGINT AS property_count,
    violent_count / crime_count AS violent_share,
    property_count / crime_count AS property_share
FROM classed_incidents
GROUP BY community_area_key
