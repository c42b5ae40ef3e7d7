-- uses: natural_hash_key
SELECT DISTINCT block_key, block
FROM natural_hash_key
WHERE block_key IS NOT NULL
