WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), vers AS (
    SELECT corpus, file_name, max(version) AS new_version FROM visible GROUP BY corpus, file_name
    HAVING count(DISTINCT version) >= 2
), pairs AS (
    SELECT v.corpus, v.file_name, vers.new_version, max(v.version) AS old_version
    FROM visible v JOIN vers USING (corpus, file_name) WHERE v.version < vers.new_version
    GROUP BY v.corpus, v.file_name, vers.new_version
), toks AS (
    SELECT v.corpus, v.file_name AS doc_id, v.version = p.new_version AS is_new,
           unnest(regexp_extract_all(v.line, '[A-Za-z0-9_]+')) AS t
    FROM visible v JOIN pairs p USING (corpus, file_name)
    WHERE v.version IN (p.new_version, p.old_version)
), counts AS (
    SELECT corpus, doc_id, lower(t) AS term,
           count(*) FILTER (WHERE NOT is_new)::BIGINT AS old_tf, count(*) FILTER (WHERE is_new)::BIGINT AS new_tf
    FROM toks GROUP BY corpus, doc_id, lower(t)
)
SELECT corpus, doc_id, term, old_tf, new_tf FROM counts WHERE old_tf <> new_tf
