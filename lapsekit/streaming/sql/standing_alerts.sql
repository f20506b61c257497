SELECT user_id, day AS last_active_day, day + 28 AS due_day FROM settled WHERE churned = 1
