-- uses: dim_date
SELECT DISTINCT
    year * 100 + month AS month_key,
    date_trunc('month', full_date)::DATE AS first_day_of_month,
    year, quarter, month, month_name
FROM dim_date
