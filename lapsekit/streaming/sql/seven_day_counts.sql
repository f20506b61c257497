SELECT delivered.day + later::INT AS day, user_id, action, count(*) AS n_events, max(ts) AS last_ts
FROM delivered, range(1, 8) t(later)
GROUP BY 1, user_id, action
