WITH docs AS (
    SELECT doc_id, text FROM documents WHERE doc_id IS NOT NULL
), sizes AS (
    SELECT count(DISTINCT doc_id) AS n_docs FROM docs
), raw_tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS t FROM docs
), tf AS (
    SELECT lower(t) AS term, doc_id, count(*) AS tf FROM raw_tokens GROUP BY lower(t), doc_id
), dfs AS (
    SELECT term, count(*) AS df FROM tf GROUP BY term
)
SELECT tf.term, tf.doc_id, tf.tf, dfs.df, tf.tf * ln((sizes.n_docs // dfs.df)::DOUBLE) AS tfidf
FROM tf JOIN dfs USING (term) CROSS JOIN sizes
