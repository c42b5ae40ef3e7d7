SELECT DISTINCT ON (id) * EXCLUDE (sent_at)
FROM (FROM crimes UNION ALL BY NAME FROM crime_updates)
ORDER BY id, updated_on DESC NULLS LAST, update_id DESC NULLS LAST
