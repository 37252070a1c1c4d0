WITH t AS (SELECT string_split(line, ' ') AS tok FROM access_log),
p AS (SELECT tok[2] AS log_user, tok[7] AS url, CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS event_time FROM t),
s AS (SELECT event_time::DATE AS day, log_user, list_filter(string_split(substr(url, 9), '&'), lambda x: starts_with(x, 'q=') AND len(x) > 2) AS terms
      FROM p WHERE event_time IS NOT NULL AND starts_with(url, '/search?'))
SELECT day, substr(terms[1], 3) AS term, count(*) AS searches, count(DISTINCT nullif(log_user, '-')) AS users FROM s WHERE len(terms) > 0 GROUP BY ALL
