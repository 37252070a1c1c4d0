WITH t AS (SELECT seq, string_split(line, ' ') AS tok FROM access_log),
p AS (SELECT seq, tok, CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS event_time FROM t),
answer AS (SELECT * FROM response_log QUALIFY row_number() OVER (PARTITION BY request_seq ORDER BY seq) = 1),
r AS (SELECT date_trunc('hour', p.event_time) AS window_start, split_part(p.tok[7], '?', 1) AS path, a.status, a.bytes
      FROM p LEFT JOIN answer a ON a.request_seq = p.seq WHERE p.event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, path, count(*) AS requests, count(status) AS answered,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) / nullif(count(status), 0) AS error_rate, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM r GROUP BY window_start, path
