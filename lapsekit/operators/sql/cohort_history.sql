SELECT DISTINCT ts::DATE AS day, user_id, plan
FROM activity_log
WHERE user_id IN (SELECT user_id FROM active WHERE day = '2014-06-17')
