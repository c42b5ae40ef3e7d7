-- Every row of the feed in the columns of the landing table.
SELECT * EXCLUDE (update_id, sent_at) FROM crime_updates
