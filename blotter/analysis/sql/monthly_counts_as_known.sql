-- The whole table is merged afresh for every cut-off; cut-off 0 is the table before the feed.
WITH versions AS (
    SELECT id, updated_on, update_id, crime_date, arrest, ifnull(strftime(sent_at, '%Y%m')::INTEGER, 0) AS sent_month
    FROM (FROM crimes UNION ALL BY NAME FROM crime_updates)
),
cut_offs AS (
    SELECT sent_month AS cut_off, lead(sent_month) OVER (ORDER BY sent_month) AS next_cut_off
    FROM (SELECT DISTINCT sent_month FROM versions)
),
states AS (
    SELECT DISTINCT ON (cut_off, id) cut_off, next_cut_off, crime_date, arrest
    FROM cut_offs
    JOIN versions ON sent_month <= cut_off
    ORDER BY cut_off, id, updated_on DESC NULLS LAST, update_id DESC NULLS LAST
)
SELECT
    known_month,
    strftime(crime_date, '%Y%m')::INTEGER AS month_key,
    count_if(sign = 1)::BIGINT AS crime_count,
    count_if(sign = 1 AND arrest IS TRUE)::BIGINT AS arrest_count,
    sum(sign)::BIGINT AS revision
FROM (SELECT *, unnest([cut_off, next_cut_off]) AS known_month, unnest([1, -1]) AS sign FROM states)
WHERE known_month > 0 AND crime_date IS NOT NULL
GROUP BY ALL
