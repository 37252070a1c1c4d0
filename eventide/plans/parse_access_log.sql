WITH t AS (SELECT seq, line, string_split(line, ' ') AS tok FROM access_log),
p AS (SELECT seq, tok, CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS event_time FROM t)
SELECT seq, tok[1] AS ip, tok[2] AS log_user, event_time, tok[6] AS method, tok[7] AS url FROM p WHERE event_time IS NOT NULL
