WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), latest AS (
    SELECT corpus, file_name, max(version) AS version FROM visible GROUP BY corpus, file_name
), cur AS (
    SELECT v.corpus, v.file_name AS doc_id, v.byte_offset, v.line AS text
    FROM visible v JOIN latest l USING (corpus, file_name, version)
), raw_tokens AS (
    SELECT corpus, doc_id, byte_offset, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS t FROM cur
), tokens AS (
    SELECT corpus, doc_id, byte_offset, lower(t) AS term FROM raw_tokens
), tf AS (
    SELECT corpus, term, doc_id, count(*) AS tf FROM tokens GROUP BY corpus, term, doc_id
), dfs AS (
    SELECT corpus, term, count(*) AS df FROM tf GROUP BY corpus, term
)
, sizes AS (SELECT corpus, doc_id, count(*) AS n FROM tf GROUP BY corpus, doc_id)
, common AS (
    SELECT a.corpus, a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS c
    FROM tf a JOIN tf b ON a.corpus = b.corpus AND a.term = b.term AND a.doc_id < b.doc_id
    GROUP BY a.corpus, a.doc_id, b.doc_id
)
SELECT c.corpus, c.doc_a, c.doc_b, c.c / (sa.n + sb.n - c.c) AS jaccard
FROM common c JOIN sizes sa ON sa.corpus = c.corpus AND sa.doc_id = c.doc_a
JOIN sizes sb ON sb.corpus = c.corpus AND sb.doc_id = c.doc_b
WHERE c.c / (sa.n + sb.n - c.c) >= 0.9
