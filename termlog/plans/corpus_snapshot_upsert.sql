WITH latest AS (
    SELECT corpus, file_name, max(version) AS version FROM corpus_lines GROUP BY corpus, file_name
)
SELECT l.corpus, l.file_name, l.version, max(c.ingested_at) AS ingested_at, count(*) AS n_lines,
       sum(coalesce(length(c.line), 0))::BIGINT AS n_chars, count(*) FILTER (WHERE c.line IS NULL) AS null_lines
FROM corpus_lines c JOIN latest l USING (corpus, file_name, version)
GROUP BY l.corpus, l.file_name, l.version
