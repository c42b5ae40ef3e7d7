-- uses: stg_crimes
SELECT
    count(*) AS crime_count,
    count(*) - count(feet) AS xy_missing,
    count(*) - count(degrees) AS degree_missing,
    count(*) - count(coalesce(feet, degrees)) AS both_missing,
    count(DISTINCT feet) AS xy_pairs,
    count(DISTINCT degrees) AS degree_pairs,
    count(DISTINCT feet || ' ' || degrees) AS joint_pairs,
    xy_missing = both_missing AND degree_missing = both_missing AND xy_pairs = joint_pairs
        AND degree_pairs = joint_pairs AS is_redundant
FROM (SELECT x_coordinate || ' ' || y_coordinate AS feet, latitude || ' ' || longitude AS degrees FROM stg_crimes)
