WITH dedup AS (
    SELECT DISTINCT ON (log_file, line_no) * FROM access_log
), split AS (
    SELECT *, regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f,
           regexp_matches(line, '^[ \t\n\r\x0B\f]*#') AS is_header,
           regexp_full_match(line, '[ \t\n\r\x0B\f]*') AS is_blank
    FROM dedup
), typed AS (
    SELECT log_file, line_no, line, shipped_at, is_header, is_blank, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(f[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(f[1] || ' ' || f[2] || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS event_time,
           f[3] AS site, f[4] AS server_ip, f[5] AS method, f[6] AS url, nullif(f[7], '-') AS query,
           CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS port,
           nullif(f[9], '-') AS username, f[10] AS client_ip, f[11] AS user_agent,
           CASE WHEN regexp_full_match(f[12], '[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS status,
           CASE WHEN regexp_full_match(f[13], '[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS substatus,
           CASE WHEN regexp_full_match(f[14], '[0-9]+') THEN TRY_CAST(f[14] AS BIGINT) END AS win32_status,
           CASE WHEN regexp_full_match(f[15], '[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END AS time_taken_ms
    FROM split
), classified AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank'
                   WHEN n = 15 AND event_time IS NOT NULL AND port IS NOT NULL AND status IS NOT NULL
                        AND substatus IS NOT NULL AND win32_status IS NOT NULL AND time_taken_ms IS NOT NULL
                   THEN 'request' ELSE 'malformed' END AS kind
    FROM typed
), reqs AS (
    SELECT log_file, line_no, event_time::TIMESTAMPTZ AS event_time, site, server_ip, method, url, query, port,
           username, client_ip, user_agent, status, substatus, win32_status, time_taken_ms, shipped_at,
           (event_time AT TIME ZONE 'UTC')::DATE AS day
    FROM classified WHERE kind = 'request'
)
SELECT * EXCLUDE (day) FROM reqs
