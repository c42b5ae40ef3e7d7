-- uses: document_words
WITH places AS (
    SELECT row_id, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM document_words
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM places
), judged AS (
    SELECT *, place + 20 <= n_words AND rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST, place) > 1 AS late
    FROM windows
), marked AS (
    SELECT *, bool_or(late) OVER (PARTITION BY row_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT
    d.doc_id,
    count(m.word) AS n_words,
    count(*) FILTER (m.removed) AS n_removed,
    sha256(coalesce(string_agg(m.word, ' ' ORDER BY m.place) FILTER (NOT m.removed), '')) AS kept_sha256
FROM document_words AS d
LEFT JOIN marked AS m USING (row_id)
GROUP BY d.row_id, d.doc_id
