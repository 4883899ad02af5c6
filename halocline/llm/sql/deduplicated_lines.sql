-- A line goes if its words have a Jaccard similarity of 0.8 or more to those of an earlier line.
WITH lines AS (
    SELECT doc_id, number, line, {doc_id: doc_id, number: number} AS place,
        list_distinct(regexp_extract_all(
            translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        )) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INT AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), tokens AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS frequency
    FROM (SELECT place, len(words) AS size, unnest(words) AS word FROM lines)
), prefixes AS (
    -- Two such lines share a word among the rarest fifth, and one more, of each.
    SELECT place, word FROM tokens
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY frequency, word) <= size // 5 + 1
), pairs AS (
    SELECT DISTINCT later.place, earlier.place AS earlier_place
    FROM prefixes later JOIN prefixes earlier USING (word) WHERE earlier.place < later.place
), going AS (
    SELECT DISTINCT own.place, true AS goes
    FROM pairs JOIN lines own USING (place) JOIN lines other ON other.place = earlier_place
    WHERE 9 * len(list_intersect(own.words, other.words)) >= 4 * (len(own.words) + len(other.words))
), outcomes AS (
    SELECT doc_id, count(*) FILTER (len(words) > 0) AS n_lines,
        list(number ORDER BY number) FILTER (goes) AS removed,
        string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL) AS kept
    FROM lines LEFT JOIN going USING (place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0)::INT AS n_lines, coalesce(len(removed), 0)::INT AS n_removed,
    coalesce(removed, []) AS removed_lines, if(text IS NULL, NULL, coalesce(kept, '')) AS text
FROM documents LEFT JOIN outcomes USING (doc_id)
