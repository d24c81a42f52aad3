WITH dedup AS (
    SELECT DISTINCT ON (store, part_file, line_no) * FROM stage_lines WHERE part_file <> '_SUCCESS'
), complete AS (
    SELECT DISTINCT store FROM stage_lines WHERE part_file = '_SUCCESS'
), split AS (
    SELECT *, regexp_split_to_array(regexp_replace(line, '[ \t\n\r\x0B\f]+$', ''), '[ \t\n\r\x0B\f]+') AS f
    FROM dedup
), freq_parsed AS (
    SELECT store, part_file, line_no, line, len(f) AS n,
           CASE WHEN len(f) >= 3 THEN f[1] END AS term,
           CASE WHEN len(f) >= 3 THEN f[2] END AS doc_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END::BIGINT AS tf
           
    FROM split WHERE stage = 'freq' 
), freq_classified AS (
    SELECT *,
        CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t\n\r\x0B\f]*') THEN 'empty'
             WHEN n < 3 THEN 'too_few_fields'
             WHEN tf IS NULL THEN 'bad_integer'
             WHEN count(*) FILTER (WHERE n >= 3) OVER (PARTITION BY store, term, doc_id) > 1 THEN 'repeated_pair'
        END AS reason
    FROM freq_parsed
), counts_parsed AS (
    SELECT store, part_file, line_no, line, len(f) AS n,
           CASE WHEN len(f) >= 4 THEN f[1] END AS term,
           CASE WHEN len(f) >= 4 THEN f[2] END AS doc_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END::BIGINT AS tf
           , CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END::BIGINT AS df
    FROM split WHERE stage = 'counts' 
), counts_classified AS (
    SELECT *,
        CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t\n\r\x0B\f]*') THEN 'empty'
             WHEN n < 4 THEN 'too_few_fields'
             WHEN tf IS NULL OR df IS NULL THEN 'bad_integer'
             WHEN count(*) FILTER (WHERE n >= 4) OVER (PARTITION BY store, term, doc_id) > 1 THEN 'repeated_pair'
        END AS reason
    FROM counts_parsed
), tfidf_parsed AS (
    SELECT store, part_file, line_no, line,
           coalesce(strpos(line, chr(9)), 0) AS tab,
           CASE WHEN ends_with(store, '3-tf-idf') THEN '@' ELSE '/' END AS sep
    FROM dedup WHERE stage = 'tfidf' 
), tfidf_keyed AS (
    SELECT *, CASE WHEN tab > 0 THEN line[1:tab - 1] END AS key, CASE WHEN tab > 0 THEN line[tab + 1:] END AS score_text
    FROM tfidf_parsed
), tfidf_classified AS (
    SELECT store, part_file, line_no, line,
           CASE WHEN coalesce(strpos(key, sep), 0) > 1 THEN key[1:strpos(key, sep) - 1] END AS term,
           CASE WHEN coalesce(strpos(key, sep), 0) > 1 THEN key[strpos(key, sep) + 1:] END AS doc_id,
           CASE WHEN regexp_full_match(score_text, '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                THEN TRY_CAST(score_text AS DOUBLE) END AS tfidf,
           CASE WHEN tab = 0 THEN 'no_tab'
                WHEN coalesce(strpos(key, sep), 0) <= 1 THEN 'bad_key'
                WHEN NOT regexp_full_match(score_text, '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)') THEN 'bad_score'
           END AS reason
    FROM tfidf_keyed
)
SELECT store, part_file, line_no, line, reason FROM freq_classified WHERE reason IS NOT NULL
UNION ALL SELECT store, part_file, line_no, line, reason FROM counts_classified WHERE reason IS NOT NULL
UNION ALL SELECT store, part_file, line_no, line, reason FROM tfidf_classified WHERE reason IS NOT NULL
