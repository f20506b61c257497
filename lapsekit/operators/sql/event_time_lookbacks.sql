WITH moments AS (
    SELECT DISTINCT user_id, ts FROM dated WHERE action = 'vprice' AND day BETWEEN '2014-01-01' AND '2014-07-19'
)
SELECT c.user_id, c.ts, c.action, count(e.ts) AS count_0,
       count(*) FILTER (e.ts >= c.ts - INTERVAL 1 DAY) AS count_1,
       count(*) FILTER (e.ts >= c.ts - INTERVAL 2 DAY) AS count_2,
       count(*) FILTER (e.ts >= c.ts - INTERVAL 7 DAY) AS count_7,
       count(*) FILTER (e.ts >= c.ts - INTERVAL 28 DAY) AS count_28,
       max(e.ts) AS last_ts
FROM (SELECT * FROM moments, actions) c
LEFT JOIN dated e ON e.user_id = c.user_id AND e.action = c.action AND e.ts < c.ts
GROUP BY c.user_id, c.ts, c.action
