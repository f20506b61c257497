SELECT DISTINCT user_id, ts, plan FROM activity_log
