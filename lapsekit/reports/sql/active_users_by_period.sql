SELECT p.day, p.period_id, count(DISTINCT user_id) AS active_users, count(user_id) AS active_user_days
FROM periods p LEFT JOIN active a ON a.day BETWEEN p.first_day AND p.last_day
GROUP BY p.day, p.period_id
