WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), latest AS (
    SELECT corpus, file_name, max(version) AS version FROM visible GROUP BY corpus, file_name
), cur AS (
    SELECT v.corpus, v.file_name AS doc_id, v.byte_offset, v.line AS text
    FROM visible v JOIN latest l USING (corpus, file_name, version)
)
, kept AS (SELECT * FROM cur WHERE regexp_matches(text, '[^ \t\n\x0B\f\r\p{Z}]'))
SELECT corpus, text AS line, count(DISTINCT doc_id)::BIGINT AS n_docs, count(*)::BIGINT AS n_occurrences
FROM kept GROUP BY corpus, text HAVING count(DISTINCT doc_id) >= 3
