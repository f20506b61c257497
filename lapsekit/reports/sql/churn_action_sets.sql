WITH RECURSIVE items AS (
    SELECT day, user_id, churned, action FROM windows WHERE lookback = 28 AND n_events > 0 AND day <= '2014-07-04'
),
contained AS (
    SELECT day, user_id, churned, action, action AS names FROM items
    UNION ALL
    SELECT s.day, s.user_id, s.churned, i.action, s.names || ',' || i.action
    FROM contained s JOIN items i ON i.day = s.day AND i.user_id = s.user_id AND i.action > s.action
)
SELECT names AS actions, count(*) AS n_anchors, sum(churned)::BIGINT AS n_churned, avg(churned) AS churn_rate
FROM contained GROUP BY names
HAVING count(*) * 100 >= (SELECT count(*) FROM settled)
