WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), latest AS (
    SELECT corpus, file_name, max(version) AS version FROM visible GROUP BY corpus, file_name
), cur AS (
    SELECT v.corpus, v.file_name AS doc_id, v.byte_offset, v.line AS text
    FROM visible v JOIN latest l USING (corpus, file_name, version)
)
, seqs AS (
    SELECT corpus, doc_id, list(coalesce('T' || text, 'N') ORDER BY byte_offset) AS seq FROM cur GROUP BY corpus, doc_id
), grouped AS (
    SELECT corpus, doc_id, min(doc_id) OVER (PARTITION BY corpus, seq) AS group_id,
           count(*) OVER (PARTITION BY corpus, seq) AS group_size
    FROM seqs
)
SELECT corpus, doc_id, group_id, group_size FROM grouped WHERE group_size >= 2
