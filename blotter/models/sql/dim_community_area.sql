-- uses: stg_crimes
SELECT ifnull(area, -1) AS community_area_key, area AS community_area, ifnull(area, 0) = 0 AS is_unknown
FROM (SELECT community_area::INTEGER AS area FROM stg_crimes UNION SELECT NULL)
