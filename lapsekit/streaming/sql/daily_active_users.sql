SELECT day, count(*) AS active_users, count(*) FILTER (day = first_day) AS new_users
FROM active JOIN starts USING (user_id) GROUP BY day
