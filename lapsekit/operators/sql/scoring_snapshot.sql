WITH live AS (
    SELECT user_id, max(day) AS last_active_day FROM active
    WHERE day BETWEEN '2014-07-05' AND '2014-07-31' GROUP BY user_id
)
SELECT c.user_id, c.action, c.lookback, c.last_active_day, count(ts) AS n_events, max(ts) AS last_ts,
       coalesce(sum(secs)::DOUBLE / count(ts), 0) AS time_mean,
       coalesce((count(ts) * sum(secs * secs) - sum(secs) * sum(secs))::DOUBLE / count(ts) / count(ts), 0)
           AS time_variance
FROM (SELECT * FROM live, actions, lookbacks) c
LEFT JOIN dated e ON e.user_id = c.user_id AND e.action = c.action AND e.day < '2014-08-01'
    AND e.day >= if(c.lookback = 0, DATE '0001-01-01', DATE '2014-08-01' - c.lookback)
GROUP BY c.user_id, c.action, c.lookback, c.last_active_day
