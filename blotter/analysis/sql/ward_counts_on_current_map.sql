-- uses: incidents
WITH current_wards AS (
    SELECT block, ward AS current_ward
    FROM incidents
    WHERE ward IS NOT NULL
    GROUP BY block, ward
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY max(crime_date) DESC, count(*) DESC, ward) = 1
)
SELECT
    year,
    current_ward,
    count(*) AS crime_count,
    count(*) FILTER (arrest) AS arrest_count,
    count(*) FILTER (domestic) AS domestic_count,
    count(*) FILTER (ward <> current_ward) AS moved_count,
    count(*) FILTER (ward IS NULL AND current_ward IS NOT NULL) AS filled_count
FROM incidents
LEFT JOIN current_wards USING (block)
GROUP BY ALL
