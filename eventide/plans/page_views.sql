SELECT count(DISTINCT seq) AS pv FROM user_behavior WHERE behavior = 'pv'
