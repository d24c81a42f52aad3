WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), latest AS (
    SELECT corpus, file_name, max(version) AS version FROM visible GROUP BY corpus, file_name
), cur AS (
    SELECT v.corpus, v.file_name AS doc_id, v.byte_offset, v.line AS text
    FROM visible v JOIN latest l USING (corpus, file_name, version)
), words AS (
    SELECT corpus, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM cur
)
SELECT corpus, word, count(*) AS n FROM words GROUP BY corpus, word
