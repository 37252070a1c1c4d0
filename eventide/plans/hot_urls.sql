WITH t AS (SELECT seq, line, string_split(line, ' ') AS tok FROM access_log),
p AS (SELECT seq, tok, CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS event_time FROM t),
req AS (SELECT tok[7] AS url, epoch(event_time)::BIGINT AS t FROM p WHERE event_time IS NOT NULL),
counts AS (SELECT (t // 5 - i.i) * 5 AS ws, url, count(*) AS cnt FROM req CROSS JOIN range(120) AS i(i) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rank FROM counts)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM ranked
