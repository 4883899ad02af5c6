-- A window is 13 words of an item, or the whole of a shorter one. Occurrences of consecutive
-- windows at consecutive places of a document form one match.
WITH texts AS (
    SELECT doc_id, item_id, text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), suffixes AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id, digest ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM (
        SELECT doc_id, item_id, md5(text) AS digest, least(len(words), 13) AS width,
            unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
), windows AS (
    SELECT item_id, digest, width, place AS item_place, array_to_string(ahead, ' ') AS passage
    FROM suffixes WHERE doc_id IS NULL AND len(ahead) = width
), passages AS (
    SELECT doc_id, place, array_to_string(ahead[:size], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS size FROM suffixes)
    WHERE doc_id IS NOT NULL AND len(ahead) >= size
), occurrences AS (
    SELECT *, place - item_place AS shift,
        place - row_number() OVER (PARTITION BY doc_id, item_id, digest, shift ORDER BY place) AS run
    FROM passages JOIN windows USING (passage)
), matched AS (
    SELECT doc_id, list(quote ORDER BY quote) AS matches, max(quote.length) AS longest,
        list(DISTINCT quote.item_id ORDER BY quote.item_id) AS items
    FROM (
        SELECT doc_id, {
            start: min(place), length: count(*) + width - 1, item_id: item_id, item_start: min(item_place)
        } AS quote
        FROM occurrences GROUP BY doc_id, item_id, digest, width, shift, run
    )
    GROUP BY doc_id
), hit AS (
    SELECT doc_id, count(DISTINCT place) AS n_places
    FROM (SELECT doc_id, unnest(range(place, place + width)) AS place FROM occurrences) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(longest, 0) AS longest_match, coalesce(matches, []) AS matches
FROM texts LEFT JOIN matched USING (doc_id) LEFT JOIN hit USING (doc_id)
WHERE doc_id IS NOT NULL
