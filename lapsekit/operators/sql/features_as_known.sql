WITH feed_days AS (SELECT DISTINCT day, user_id FROM combined_activity WHERE day BETWEEN '2014-08-01' AND '2014-08-20')
SELECT c.day, c.user_id, c.action,
       count(ts) FILTER (received IS NULL OR received < c.day) AS n_known, count(ts) AS n_final
FROM (SELECT * FROM feed_days, actions) c
LEFT JOIN combined e ON e.user_id = c.user_id AND e.action = c.action AND e.day BETWEEN c.day - 28 AND c.day - 1
GROUP BY c.day, c.user_id, c.action
