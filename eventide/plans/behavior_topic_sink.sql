SELECT value FROM (
SELECT DISTINCT seq, CAST(user_id AS VARCHAR) || ',' || CAST(item_id AS VARCHAR) || ',' || coalesce(CAST(category_id AS VARCHAR), '') || ','
       || coalesce(behavior, '') || ',' || CAST(ts AS VARCHAR) AS value FROM user_behavior
)
