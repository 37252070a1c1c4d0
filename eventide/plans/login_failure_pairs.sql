WITH l AS (SELECT *, lag(event_type) OVER w AS pt, lag(ts) OVER w AS pts, lag(seq) OVER w AS pseq
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, pseq AS first_seq, seq AS second_seq, make_timestamp((pts) * 1000000) AS first_time, make_timestamp((ts) * 1000000) AS second_time
FROM l WHERE event_type = 'fail' AND pt = 'fail' AND ts - pts < 2
