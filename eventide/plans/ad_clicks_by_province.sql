SELECT province, ad_id, count(DISTINCT seq) AS cnt FROM ad_click_log GROUP BY ALL
