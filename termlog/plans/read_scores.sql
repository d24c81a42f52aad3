WITH dedup AS (
    SELECT DISTINCT ON (store, part_file, line_no) * FROM stage_lines WHERE part_file <> '_SUCCESS'
), complete AS (
    SELECT DISTINCT store FROM stage_lines WHERE part_file = '_SUCCESS'
), split AS (
    SELECT *, regexp_split_to_array(regexp_replace(line, '[ \t\n\r\x0B\f]+$', ''), '[ \t\n\r\x0B\f]+') AS f
    FROM dedup
), tfidf_parsed AS (
    SELECT store, part_file, line_no, line,
           coalesce(strpos(line, chr(9)), 0) AS tab,
           CASE WHEN ends_with(store, '3-tf-idf') THEN '@' ELSE '/' END AS sep
    FROM dedup WHERE stage = 'tfidf' AND store IN (SELECT store FROM complete)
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
SELECT store, term, doc_id, tfidf FROM tfidf_classified WHERE reason IS NULL
