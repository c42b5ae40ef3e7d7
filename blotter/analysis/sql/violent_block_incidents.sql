-- uses: incidents, block_violent_mix
SELECT crime_id, block, mix_ratio, crime_date, category AS primary_type, arrest, domestic
FROM incidents
JOIN block_violent_mix USING (block)
WHERE mix_ratio >= 1.25
