SELECT make_timestamp((ts // 5000 - i.i) * 5000 * 1000) AS window_start, make_timestamp(((ts // 5000 - i.i) * 5000 + 3600000) * 1000) AS window_end,
       behavior, channel, count(*) AS cnt
FROM marketing_events CROSS JOIN range(720) AS i(i) GROUP BY ALL
