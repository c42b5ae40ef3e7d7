-- uses: dim_crime_type
SELECT md5(primary_type) AS crime_category_key, primary_type
FROM dim_crime_type
GROUP BY primary_type
HAVING primary_type IS NOT NULL
