SELECT DISTINCT ts::DATE AS day, user_id, plan FROM activity_log
