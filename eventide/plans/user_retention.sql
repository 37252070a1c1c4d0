WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(date_diff('day', cohort_day, day) AS INTEGER) AS day_number, count(*) AS users, cohort_size, count(*) / cohort_size AS retention
FROM d JOIN c USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day_number, cohort_size
