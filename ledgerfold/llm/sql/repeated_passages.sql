-- The words that no repeated window of 35 words covers.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), kept AS (
    SELECT row_no, place, word
    FROM (SELECT *, size = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeated FROM windows)
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
), rests AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN rests USING (row_no)
