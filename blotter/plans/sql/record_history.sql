WITH versions AS (
    SELECT DISTINCT * EXCLUDE (sent_at) FROM (FROM crimes UNION ALL BY NAME FROM crime_updates)
),
changing AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (updated_on, update_id)))) AS content FROM versions)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY id ORDER BY updated_on NULLS FIRST, update_id NULLS FIRST
    )
)
SELECT
    *,
    (row_number() OVER in_order)::INTEGER AS version_no,
    lead(updated_on) OVER in_order AS valid_to,
    lead(id) OVER in_order IS NULL AS is_current
FROM changing
WINDOW in_order AS (PARTITION BY id ORDER BY updated_on NULLS FIRST, update_id NULLS FIRST)
