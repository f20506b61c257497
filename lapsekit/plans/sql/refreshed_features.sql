WITH days AS (
    SELECT day, user_id, bool_or(received IS NULL) AS was_stored FROM combined_activity
    WHERE day BETWEEN '2014-01-01' AND '2014-07-19' GROUP BY day, user_id
),
timed AS (SELECT *, epoch(date_trunc('second', ts))::HUGEINT AS secs FROM combined)
SELECT c.day, c.user_id, c.action, c.lookback, count(ts) AS n_events,
       coalesce((count(ts) * sum(secs * secs) - sum(secs) * sum(secs))::DOUBLE / count(ts) / count(ts), 0)
           AS time_variance,
       if(c.was_stored, count(ts) FILTER (received IS NULL), NULL) AS previous_n_events
FROM (SELECT * FROM days, actions, lookbacks) c
LEFT JOIN timed e ON e.user_id = c.user_id AND e.action = c.action AND e.day < c.day
    AND e.day >= if(c.lookback = 0, DATE '0001-01-01', c.day - c.lookback)
GROUP BY c.day, c.user_id, c.action, c.lookback, c.was_stored
HAVING n_events IS DISTINCT FROM previous_n_events
