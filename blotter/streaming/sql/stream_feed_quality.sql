SELECT
    sent_at::DATE AS sent_day,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS messages,
    count(DISTINCT update_id) FILTER (crime_date IS NULL) AS undated,
    count(DISTINCT update_id) FILTER (iucr IS NULL OR trim(iucr, ' ') = '') AS no_code,
    count(DISTINCT update_id) FILTER (block IS NULL OR trim(block, ' ') = '') AS no_block,
    count(DISTINCT update_id) FILTER (community_area IS NULL OR community_area = 0) AS no_area,
    count(DISTINCT update_id) FILTER (sent_at > crime_date + INTERVAL 720 HOURS) AS late
FROM crime_updates
GROUP BY sent_day
