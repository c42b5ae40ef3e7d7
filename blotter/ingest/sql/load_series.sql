-- The exports loaded one by one: always replacing, always appending, and as their settings say.
-- contents lists the steps whose rows are then in the table; step 0 is the table as it started.
-- uses: export_verdicts, export_values
WITH RECURSIVE holders AS (
    SELECT id, 0::BIGINT AS step FROM crimes
    UNION
    SELECT id, step FROM export_values JOIN export_verdicts USING (export_id)
),
loads AS (
    SELECT
        *,
        unnest(['replace', 'append', 'setting']) AS series,
        unnest(['replace', 'append', if(lower(load_clean) IN ('false', '0', 'no'), 'append', 'replace')]) AS load_mode
    FROM export_verdicts
    LEFT JOIN (
        SELECT a.step, list(DISTINCT b.step) AS shares_ids_with FROM holders a JOIN holders b USING (id) GROUP BY ALL
    ) USING (step)
),
states(series, step, load_mode, status, contents) AS (
    SELECT unnest(['replace', 'append', 'setting']), 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, [0::BIGINT]
    UNION ALL
    SELECT
        l.series,
        l.step,
        l.load_mode,
        coalesce(
            l.refusal, if(l.load_mode = 'append' AND list_has_any(l.shares_ids_with, s.contents), 'conflict', 'loaded')
        ) AS outcome,
        CASE
            WHEN outcome <> 'loaded' THEN s.contents
            WHEN l.load_mode = 'append' THEN list_append(s.contents, l.step)
            ELSE [l.step]
        END
    FROM states s
    JOIN loads l ON l.series = s.series AND l.step = s.step + 1
)
SELECT * FROM states
