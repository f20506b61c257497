SELECT action, lookback, count(*) FILTER (n_events > 0) AS n_done, count(*) FILTER (n_events = 0) AS n_not_done,
       avg(churned) FILTER (n_events > 0) AS churn_rate_done, avg(churned) FILTER (n_events = 0) AS churn_rate_not_done,
       churn_rate_done / nullif(churn_rate_not_done, 0) AS lift
FROM (SELECT * FROM actions, lookbacks)
LEFT JOIN (SELECT * FROM windows WHERE day <= '2014-07-04') USING (action, lookback)
GROUP BY action, lookback
