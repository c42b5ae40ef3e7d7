-- uses: landing_upsert
WITH sent AS (
    SELECT id, count(DISTINCT update_id) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM crime_updates
    GROUP BY id
),
versions AS (
    SELECT id, arrest, updated_on,
        dense_rank() OVER (PARTITION BY id ORDER BY updated_on NULLS FIRST, update_id NULLS FIRST) AS version_no
    FROM (FROM crimes UNION ALL BY NAME FROM crime_updates)
),
milestones AS (
    SELECT id, first(updated_on ORDER BY version_no) FILTER (arrest) AS arrest_recorded_on
    FROM versions
    GROUP BY id
    HAVING min(version_no) FILTER (arrest) > max(version_no) FILTER (arrest IS NOT TRUE)
)
SELECT
    id AS crime_id, crime_date, arrest, messages, first_sent_at, last_sent_at, arrest_recorded_on,
    (arrest_recorded_on::DATE - crime_date::DATE)::INTEGER AS days_to_arrest
FROM landing_upsert
JOIN sent USING (id)
LEFT JOIN milestones USING (id)
