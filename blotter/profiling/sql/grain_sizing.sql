-- uses: incidents
SELECT grain, grain_rows, (SELECT count(*) FROM incidents) / nullif(grain_rows, 0) AS reduction
FROM (
    UNPIVOT (
        SELECT
            count(DISTINCT (beat, district, ward, community_area)) AS location,
            count(DISTINCT (beat, district, ward, community_area, location_description)) AS location_place,
            count(DISTINCT (month_key, community_area, iucr)) AS month_area_code,
            count(DISTINCT (month_key, community_area, category)) AS month_area_category,
            count(DISTINCT (month_key, block)) AS month_block,
            count(DISTINCT (block, location_description)) AS block_place
        FROM incidents
    ) ON COLUMNS(*) INTO NAME grain VALUE grain_rows
)
