SELECT user_id, action, count(*) AS n_events, max(ts) AS last_ts, sum(secs)::DOUBLE / count(*) AS time_mean,
       (count(*) * sum(secs * secs) - sum(secs) * sum(secs))::DOUBLE / count(*) / count(*) AS time_variance
FROM dated GROUP BY user_id, action
