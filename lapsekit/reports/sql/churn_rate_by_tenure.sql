SELECT (SELECT max(lookback) FROM lookbacks WHERE lookback <= day - first_day) AS tenure_from,
       (SELECT max(lookback) FROM lookbacks WHERE lookback <= earlier_days) AS experience_from,
       count(*) AS n_anchors, sum(churned)::BIGINT AS n_churned, count(DISTINCT user_id) AS n_users,
       avg(churned) AS churn_rate
FROM visits WHERE day BETWEEN '2014-01-01' AND '2014-07-04'
GROUP BY 1, 2
