-- uses: document_words
WITH lines AS (
    SELECT row_id, doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM document_words)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), judged AS (
    SELECT *, coalesce(length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key), false) AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
