-- Every cell without a lower neighbour floods all that it can reach, and each cell keeps the lowest flood.
-- uses: stg_crimes
WITH RECURSIVE cells AS (
    SELECT floor(x_coordinate / 660)::INTEGER AS x, floor(y_coordinate / 660)::INTEGER AS y, count(*) AS crime_count
    FROM stg_crimes
    WHERE abs(x_coordinate::BIGINT) + abs(y_coordinate::BIGINT) > 0
    GROUP BY ALL
),
dense AS (SELECT * FROM cells QUALIFY crime_count * count(*) OVER () >= 2 * sum(crime_count) OVER ()),
touching AS (
    SELECT [x, y] AS cell, [x + step // 3 - 1, y + step % 3 - 1]::INTEGER[] AS neighbour
    FROM (SELECT x, y, unnest(range(9)) AS step FROM dense)
    WHERE neighbour IN (SELECT [x, y] FROM dense)
),
reached(origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell)
)
SELECT
    x AS cell_x, y AS cell_y, crime_count, origin[1] AS hotspot_x, origin[2] AS hotspot_y,
    count(*) OVER (PARTITION BY origin) AS hotspot_cells,
    (sum(crime_count) OVER (PARTITION BY origin))::BIGINT AS hotspot_crimes
FROM dense
JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) ON cell = [x, y]
