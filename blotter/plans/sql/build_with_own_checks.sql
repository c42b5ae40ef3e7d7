-- uses: quality_report, model_readers, fct_crimes, dim_crime_type, dim_community_area
WITH RECURSIVE own(model, check_name, column_name, failures) AS (
    SELECT 'fct_crimes', 'unique', 'case_number', count(case_number)
    FROM (SELECT case_number FROM fct_crimes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_crime_type', 'not_null', 'primary_type', count(*) FROM dim_crime_type WHERE primary_type IS NULL
    UNION ALL
    SELECT 'dim_community_area', 'relationships', 'community_area', count(community_area)
    FROM dim_community_area ANTI JOIN area_population USING (community_area)
    UNION ALL
    SELECT 'dim_crime_type', 'relationships', 'primary_type', count(primary_type)
    FROM dim_crime_type ANTI JOIN crime_classes USING (primary_type)
    UNION ALL
    SELECT 'dim_community_area', 'area_range', '*', count(*)
    FROM dim_community_area WHERE community_area < 0 OR community_area > 77
    UNION ALL
    SELECT 'fct_crimes', 'whole_position', '*', count(*) FROM fct_crimes WHERE (latitude IS NULL) <> (longitude IS NULL)
),
checks AS (
    SELECT *, false AS is_own FROM quality_report
    UNION ALL BY NAME
    SELECT *, true AS is_own FROM own
),
unusable(model, is_skipped) AS (
    SELECT model, false FROM checks WHERE failures > 0
    UNION
    SELECT unnest(models), true FROM unusable JOIN model_readers ON input = model
),
compared AS (
    SELECT *, CASE
        WHEN is_own OR check_name <> 'relationships' THEN model
        WHEN column_name = 'time_key' THEN 'dim_time_of_day'
        ELSE 'dim_' || column_name[:-5]
    END AS other
    FROM checks
)
SELECT
    model, check_name, column_name, is_own,
    CASE WHEN is_skipped THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'ok' END AS status,
    if(is_skipped, NULL, failures) AS failures
FROM (
    SELECT *, EXISTS (FROM unusable u WHERE u.is_skipped AND u.model IN (c.model, c.other)) AS is_skipped
    FROM compared c
)
