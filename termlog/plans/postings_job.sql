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
)
, good AS (SELECT store, term, doc_id, tf FROM freq_classified WHERE reason IS NULL)
SELECT store, term, doc_id, tf, count(*) OVER (PARTITION BY store, term) AS df FROM good
