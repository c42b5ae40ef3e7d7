-- uses: landing_upsert
WITH old AS (
    FROM (SELECT COLUMNS(* EXCLUDE (updated_on))::TEXT FROM crimes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
),
new AS (
    FROM (SELECT COLUMNS(* EXCLUDE (updated_on, update_id))::TEXT FROM landing_upsert WHERE update_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT
    column_name,
    count(*) AS replaced_records,
    count(new.value) FILTER (old.value IS NULL) AS filled,
    count(old.value) FILTER (new.value IS NULL) AS cleared,
    count(*) FILTER (old.value <> new.value) AS changed
FROM old
JOIN new USING (id, column_name)
GROUP BY column_name
