-- The newest version of each record in the feed.
SELECT DISTINCT ON (id) * EXCLUDE (update_id, sent_at)
FROM crime_updates
ORDER BY id, updated_on DESC NULLS LAST, update_id DESC
