WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), latest AS (
    SELECT corpus, file_name, max(version) AS version FROM visible GROUP BY corpus, file_name
), cur AS (
    SELECT v.corpus, v.file_name AS doc_id, v.byte_offset, v.line AS text
    FROM visible v JOIN latest l USING (corpus, file_name, version)
), names AS (
    SELECT corpus, name AS doc_id FROM corpus_entries
    WHERE kind = 'file' AND NOT (starts_with(name, '_') OR starts_with(name, '.'))
    UNION
    SELECT corpus, file_name FROM visible
), folders AS (
    SELECT corpus FROM corpus_entries UNION SELECT corpus FROM corpus_lines
), sizes AS (
    SELECT f.corpus, count(n.doc_id)::BIGINT AS n_docs
    FROM folders f LEFT JOIN names n USING (corpus) GROUP BY f.corpus
)
SELECT corpus, n_docs FROM sizes
