-- Per document, the words that lie in a run of twenty that also starts earlier, and the others.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place, len(list) AS size FROM split
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words
), repeats AS (
    SELECT doc_id, word, place,
        place + 20 <= size AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS again
    FROM runs
), covered AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
