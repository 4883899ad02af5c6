-- Stupid backoff over the trigrams of all other documents. The empty n-gram counts the words.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), histories AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS recent
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), ngrams AS (
    SELECT doc_id, place, n, len(recent) - n AS steps_back,
        coalesce(array_to_string(recent[steps_back + 1:], ' '), '') AS ngram,
        coalesce(array_to_string(recent[steps_back + 1:len(recent) - 1], ' '), '') AS context
    FROM (SELECT *, unnest(range(len(recent) + 1)) AS n FROM histories)
), counts AS (
    SELECT doc_id, ngram, sum(count(*)) OVER (PARTITION BY ngram) - count(*) AS elsewhere
    FROM ngrams GROUP BY doc_id, ngram
), longest AS (
    SELECT g.doc_id, n,
        ln(if(n = 0, 1, whole.elsewhere) / greatest(given.elsewhere, 1)) + steps_back * ln(0.4) AS score
    FROM ngrams g
    JOIN counts whole ON whole.doc_id = g.doc_id AND whole.ngram = g.ngram
    JOIN counts given ON given.doc_id = g.doc_id AND given.ngram = g.context
    WHERE n = 0 OR whole.elsewhere > 0
    QUALIFY n = max(n) OVER (PARTITION BY g.doc_id, place)
)
SELECT doc_id, count(n) AS n_words, coalesce(sum(score), 0) AS log_score,
    [count(*) FILTER (n = 0), count(*) FILTER (n = 1), count(*) FILTER (n = 2), count(*) FILTER (n = 3)]
        AS n_by_order,
    exp(-avg(score)) AS perplexity
FROM documents LEFT JOIN longest USING (doc_id) GROUP BY doc_id
