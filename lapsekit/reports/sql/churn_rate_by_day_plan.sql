WITH daily AS (
    SELECT day, plan, count(*) AS n_anchors, sum(churned)::BIGINT AS n_churned
    FROM panel WHERE day <= '2014-07-04' GROUP BY day, plan
)
SELECT a.*, a.n_churned / a.n_anchors AS churn_rate, sum(b.n_churned) / sum(b.n_anchors) AS churn_rate_7d
FROM daily a JOIN daily b ON b.plan IS NOT DISTINCT FROM a.plan AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.plan, a.n_anchors, a.n_churned
