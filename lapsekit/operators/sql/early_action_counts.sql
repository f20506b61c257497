SELECT c.user_id, c.action, c.first_ts,
       count(*) FILTER (ts < first_ts + INTERVAL 1 DAY) AS count_1,
       count(*) FILTER (ts < first_ts + INTERVAL 2 DAY) AS count_2,
       count(*) FILTER (ts < first_ts + INTERVAL 7 DAY) AS count_7,
       count(*) FILTER (ts < first_ts + INTERVAL 28 DAY) AS count_28
FROM (SELECT * FROM starts, actions WHERE first_day BETWEEN '2014-01-01' AND '2014-07-19') c
LEFT JOIN dated e ON e.user_id = c.user_id AND e.action = c.action AND e.ts >= c.first_ts
GROUP BY c.user_id, c.action, c.first_ts
