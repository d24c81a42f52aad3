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
), passages AS (
    SELECT corpus, doc_id, p, string_agg(t, ' ') OVER w AS words, count(*) OVER w AS n
    FROM terms WINDOW w AS (PARTITION BY corpus, doc_id ORDER BY p ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), shared AS (
    SELECT corpus, words FROM passages WHERE n = 8 GROUP BY corpus, words HAVING count(DISTINCT doc_id) > 1
), covered AS (
    SELECT DISTINCT corpus, doc_id, unnest(range(p, p + 8)) AS p FROM passages SEMI JOIN shared USING (corpus, words) WHERE n = 8
), found AS (
    SELECT corpus, doc_id, count(*) AS reused FROM covered GROUP BY corpus, doc_id
), sizes AS (
    SELECT corpus, doc_id, count(*) AS n_terms FROM terms GROUP BY corpus, doc_id
)
SELECT corpus, doc_id, n_terms, coalesce(reused, 0)::BIGINT AS reused_terms, coalesce(reused, 0) / n_terms AS reused_share
FROM sizes LEFT JOIN found USING (corpus, doc_id)
