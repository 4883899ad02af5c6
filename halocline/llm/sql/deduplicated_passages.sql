-- A word goes if it lies in a window of 20 words whose sequence also starts earlier.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS whole
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM windows
), covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
), going AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM covered WHERE goes
), spans AS (
    SELECT doc_id, sum(span.length) AS n_removed, list(span ORDER BY span) AS removed
    FROM (SELECT doc_id, {start: min(place), length: count(*)} AS span FROM going GROUP BY doc_id, run)
    GROUP BY doc_id
), staying AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept
    FROM covered WHERE NOT goes GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256, coalesce(removed, []) AS removed
FROM texts LEFT JOIN spans USING (doc_id) LEFT JOIN staying USING (doc_id)
