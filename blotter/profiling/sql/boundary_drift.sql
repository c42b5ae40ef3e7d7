-- uses: incident_zones
WITH yearly AS (
    SELECT DISTINCT ON (geography, block, year) geography, block, year, zone
    FROM (SELECT geography, block, year, zone, count(*) AS crimes FROM incident_zones GROUP BY ALL)
    ORDER BY
        geography, block, year, crimes DESC,
        if(geography IN ('ward', 'community_area'), try_cast(zone AS INTEGER), 0), zone
)
SELECT
    y.geography,
    y.year,
    count(*) AS blocks_compared,
    count_if(y.zone <> p.zone)::BIGINT AS blocks_changed,
    blocks_changed / blocks_compared AS changed_share
FROM yearly y
JOIN yearly p ON p.geography = y.geography AND p.block = y.block AND p.year = y.year - 1
GROUP BY y.geography, y.year
