-- uses: stg_crimes
SELECT
    md5(block) AS block_key,
    block,
    len(latitudes) AS located_crimes,
    list_sort(latitudes)[(len(latitudes) + 1) // 2] AS latitude,
    list_sort(longitudes)[(len(longitudes) + 1) // 2] AS longitude
FROM (
    SELECT
        block,
        ifnull(list(latitude) FILTER (latitude + longitude IS NOT NULL), []) AS latitudes,
        ifnull(list(longitude) FILTER (latitude + longitude IS NOT NULL), []) AS longitudes
    FROM stg_crimes
    WHERE block IS NOT NULL
    GROUP BY block
)
