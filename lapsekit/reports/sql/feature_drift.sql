WITH bins(low, high) AS (VALUES (0, 0), (1, 1), (2, 6), (7, 27), (28, 1e18)),
months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM range_days),
shares AS (
    SELECT c.month, c.action, low, count(day) AS n_anchors, count(*) FILTER (n_events = 0) AS n_zero,
           (count(*) FILTER (n_events BETWEEN low AND high) + 1) / (count(day) + 5) AS share
    FROM (SELECT * FROM months, actions, bins) c
    LEFT JOIN windows w ON w.lookback = 28 AND w.action = c.action AND date_trunc('month', w.day) = c.month
    GROUP BY c.month, c.action, low
)
SELECT p.month, p.action, p.n_anchors, p.n_zero, sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares p JOIN shares q ON q.action = p.action AND q.low = p.low AND q.month = '2014-01-01'
GROUP BY p.month, p.action, p.n_anchors, p.n_zero
