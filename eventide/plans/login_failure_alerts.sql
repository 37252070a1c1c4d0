WITH src AS (SELECT * FROM login_log),
prev AS (SELECT *, lag(event_type) OVER w AS pt, lag(ts) OVER w AS pts
         FROM src WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
fails AS (SELECT *, CASE WHEN pt IS NULL OR pt <> 'fail' OR ts - pts > 2 THEN 1 ELSE 0 END AS starts FROM prev WHERE event_type = 'fail'),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM fails),
pos AS (SELECT *, row_number() OVER (PARTITION BY user_id, run ORDER BY ts, seq) AS k,
               lag(seq) OVER (PARTITION BY user_id, run ORDER BY ts, seq) AS fseq,
               lag(ts) OVER (PARTITION BY user_id, run ORDER BY ts, seq) AS fts FROM runs)
SELECT user_id, fseq AS first_seq, seq AS second_seq, make_timestamp((fts) * 1000000) AS first_time, make_timestamp((ts) * 1000000) AS second_time FROM pos WHERE k % 2 = 0
