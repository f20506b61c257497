SELECT action, date_trunc('hour', ts) AS hour_start, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM delivered WHERE received BETWEEN ts AND ts + INTERVAL 48 HOUR
GROUP BY action, hour_start
