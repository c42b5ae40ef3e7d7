-- Every total is added up afresh from the monthly counts.
-- uses: fct_monthly_crime_types, dim_month
WITH seen_from AS (
    SELECT *, unnest((SELECT list(month_key) FROM dim_month)) AS report_month
    FROM fct_monthly_crime_types
    WHERE crime_type_key IS NOT NULL
),
placed AS (
    SELECT
        *,
        (month_key = report_month)::INTEGER AS in_month,
        (month_key <= report_month)::INTEGER AS so_far,
        (month_key BETWEEN report_month // 100 * 100 AND report_month)::INTEGER AS in_year
    FROM seen_from
)
SELECT
    report_month AS month_key,
    crime_type_key,
    sum(in_month * COLUMNS('^(.*_count)$'))::BIGINT AS "\1",
    sum(so_far * COLUMNS('^(.*_count)$'))::BIGINT AS "cumulative_\1",
    sum(in_year * COLUMNS('^(.*_count)$'))::BIGINT AS "ytd_\1"
FROM placed
GROUP BY report_month, crime_type_key
