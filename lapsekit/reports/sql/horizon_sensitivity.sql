WITH gaps AS (
    SELECT day, if(next_day <= '2014-07-31', next_day - day, NULL) AS gap
    FROM visits WHERE day BETWEEN '2014-01-01' AND '2014-07-19'
)
SELECT horizon::INT AS horizon, count(day) AS n_anchors,
       count(day) FILTER (gap IS NULL OR gap >= horizon) AS n_churned,
       count(day) FILTER (gap >= horizon) AS n_returned_later, n_churned / nullif(n_anchors, 0) AS churn_rate
FROM range(2, 91) t(horizon) LEFT JOIN gaps ON day <= DATE '2014-08-01' - horizon::INT
GROUP BY horizon
