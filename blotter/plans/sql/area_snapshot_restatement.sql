-- uses: incidents, incidents of landing_upsert
SELECT
    month_key,
    community_area_key,
    category AS primary_type,
    count(nullif(sign, 1)) AS crimes_before,
    count(nullif(sign, -1)) AS crimes_after,
    sum(if(arrest, sign, 0))::BIGINT AS arrest_change,
    sum(if(domestic, sign, 0))::BIGINT AS domestic_change
FROM (SELECT *, -1 AS sign FROM incidents UNION ALL BY NAME SELECT *, 1 AS sign FROM incidents_of_landing_upsert)
WHERE iucr IS NOT NULL
GROUP BY month_key, community_area_key, category
HAVING crimes_before <> crimes_after OR arrest_change <> 0 OR domestic_change <> 0
