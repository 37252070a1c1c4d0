SELECT behavior, channel, count(*) AS cnt FROM marketing_events GROUP BY ALL
