WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), latest AS (
    SELECT corpus, file_name, max(version) AS version FROM visible GROUP BY corpus, file_name
), cur AS (
    SELECT v.corpus, v.file_name AS doc_id, v.byte_offset, v.line_id, v.line AS text
    FROM visible v JOIN latest l USING (corpus, file_name, version)
), placed AS (
    SELECT corpus, doc_id, byte_offset, line_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS t,
           generate_subscripts(regexp_extract_all(text, '[A-Za-z0-9_]+'), 1) AS i
    FROM cur
), terms AS (
    SELECT corpus, doc_id, lower(t) AS t, row_number() OVER (PARTITION BY corpus, doc_id ORDER BY byte_offset, line_id, i) AS p
    FROM placed
), counts AS (
    SELECT t, count(*) AS n, len(t) AS l FROM terms GROUP BY t
), pairs AS (
    SELECT a.t AS a, a.n AS an, b.t AS b, b.n AS bn
    FROM counts a JOIN counts b ON a.t < b.t AND abs(a.l - b.l) <= 1 AND levenshtein(a.t, b.t) = 1
)
SELECT CASE WHEN an >= bn THEN b ELSE a END AS term, CASE WHEN an >= bn THEN a ELSE b END AS suggestion,
       least(an, bn) AS term_count, greatest(an, bn) AS suggestion_count
FROM pairs
