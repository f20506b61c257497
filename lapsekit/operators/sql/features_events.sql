WITH clicks AS (
    SELECT user_id, event_type AS action, ts, ts::DATE AS day, epoch(date_trunc('second', ts))::HUGEINT AS secs
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
click_days AS (SELECT DISTINCT user_id, day FROM clicks WHERE action IN ('view', 'click', 'purchase')),
cells AS (
    SELECT a.*, action, lookback,
           (NOT EXISTS (FROM click_days b WHERE b.user_id = a.user_id AND b.day - a.day IN (1, 2)))::INT AS churned
    FROM click_days a, (VALUES ('click'), ('error'), ('purchase'), ('signup'), ('view')) t(action), lookbacks
    WHERE a.day BETWEEN '2024-01-01' AND '2024-01-30'
)
SELECT c.day, c.user_id, c.action, c.lookback, count(ts) AS n_events, max(ts) AS last_ts,
       coalesce(sum(secs)::DOUBLE / count(ts), 0) AS time_mean,
       coalesce((count(ts) * sum(secs * secs) - sum(secs) * sum(secs))::DOUBLE / count(ts) / count(ts), 0)
           AS time_variance,
       c.churned
FROM cells c
LEFT JOIN clicks e ON e.user_id = c.user_id AND e.action = c.action AND e.day < c.day
    AND e.day >= if(c.lookback = 0, DATE '0001-01-01', c.day - c.lookback)
GROUP BY c.day, c.user_id, c.action, c.lookback, c.churned
