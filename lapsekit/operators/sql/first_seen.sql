SELECT user_id, min(ts) AS first_ts FROM activity_log GROUP BY user_id
