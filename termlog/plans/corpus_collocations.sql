WITH visible AS (
    SELECT * FROM corpus_lines
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), latest AS (
    SELECT corpus, file_name, max(version) AS version FROM visible GROUP BY corpus, file_name
), cur AS (
    SELECT v.corpus, v.file_name AS doc_id, v.byte_offset, v.line_id, v.line AS text
    FROM visible v JOIN latest l USING (corpus, file_name, version)
), listed AS (
    SELECT corpus, list_transform(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda t: lower(t)) AS t FROM cur
), pairs AS (
    SELECT corpus, unnest(t[:len(t) - 1]) AS a, unnest(t[2:]) AS b FROM listed WHERE len(t) > 1
), c AS (
    SELECT corpus, a, b, count(*)::DOUBLE AS n_ab FROM pairs GROUP BY corpus, a, b
), m AS (
    SELECT *, sum(n_ab) OVER (PARTITION BY corpus, a) AS n_a, sum(n_ab) OVER (PARTITION BY corpus, b) AS n_b,
           sum(n_ab) OVER (PARTITION BY corpus) AS n
    FROM c
), scored AS (
    SELECT *, 2 * (n_ab * ln(n_ab * n / (n_a * n_b))
        + CASE WHEN n_a > n_ab THEN (n_a - n_ab) * ln((n_a - n_ab) * n / (n_a * (n - n_b))) ELSE 0 END
        + CASE WHEN n_b > n_ab THEN (n_b - n_ab) * ln((n_b - n_ab) * n / ((n - n_a) * n_b)) ELSE 0 END
        + CASE WHEN n - n_a - n_b + n_ab > 0
               THEN (n - n_a - n_b + n_ab) * ln((n - n_a - n_b + n_ab) * n / ((n - n_a) * (n - n_b))) ELSE 0 END) AS llr
    FROM m
)
SELECT corpus, a AS first_term, b AS second_term, n_ab::BIGINT AS n_pairs, llr
FROM scored WHERE n_ab * n > n_a * n_b AND llr >= 10.83
