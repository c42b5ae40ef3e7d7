-- uses: incidents
WITH monthly AS (
    SELECT DISTINCT ON (iucr, month_key) iucr, month_key, [primary_type, description, fbi_code] AS labels
    FROM (
        SELECT *, count(*) OVER (PARTITION BY iucr, month_key, primary_type, description, fbi_code) AS uses
        FROM incidents
        WHERE iucr IS NOT NULL
    )
    ORDER BY iucr, month_key, crime_date DESC, uses DESC, primary_type, description, fbi_code
),
starts AS (
    SELECT * FROM monthly
    QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY iucr ORDER BY month_key)
)
SELECT
    iucr,
    (row_number() OVER versions)::INTEGER AS version_no,
    labels[1] AS primary_type,
    labels[2] AS description,
    labels[3] AS fbi_code,
    month_key AS valid_from_month,
    lead(month_key) OVER versions AS valid_to_month,
    lead(month_key) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY iucr ORDER BY month_key)
