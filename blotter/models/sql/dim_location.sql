-- uses: composite_hash_key
SELECT DISTINCT location_key, beat, district, ward, community_area
FROM composite_hash_key
