-- Long lines that five documents share stay only in the last of them.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(doc_id, -9223372036854775808) AS id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_no, doc_id, id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), common AS (
    SELECT key, max(id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (id < keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER ((id < keeper) IS NOT TRUE), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY row_no, doc_id
