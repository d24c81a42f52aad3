WITH dedup AS (
    SELECT DISTINCT ON (store, part_file, line_no) * FROM stage_lines WHERE part_file <> '_SUCCESS'
), complete AS (
    SELECT DISTINCT store FROM stage_lines WHERE part_file = '_SUCCESS'
), split AS (
    SELECT *, regexp_split_to_array(regexp_replace(line, '[ \t\n\r\x0B\f]+$', ''), '[ \t\n\r\x0B\f]+') AS f
    FROM dedup
), counts_parsed AS (
    SELECT store, part_file, line_no, line, len(f) AS n,
           CASE WHEN len(f) >= 4 THEN f[1] END AS term,
           CASE WHEN len(f) >= 4 THEN f[2] END AS doc_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END::BIGINT AS tf
           , CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END::BIGINT AS df
    FROM split WHERE stage = 'counts' AND store IN (SELECT store FROM complete)
), counts_classified AS (
    SELECT *,
        CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t\n\r\x0B\f]*') THEN 'empty'
             WHEN n < 4 THEN 'too_few_fields'
             WHEN tf IS NULL OR df IS NULL THEN 'bad_integer'
             WHEN count(*) FILTER (WHERE n >= 4) OVER (PARTITION BY store, term, doc_id) > 1 THEN 'repeated_pair'
        END AS reason
    FROM counts_parsed
)
SELECT store, term, doc_id, tf, df FROM counts_classified WHERE reason IS NULL
