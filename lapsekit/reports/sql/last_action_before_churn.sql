WITH closed AS (
    SELECT action, churned FROM settled JOIN dated USING (user_id, day)
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY ts DESC, action) = 1
)
SELECT action, count(*) AS n_anchors, sum(churned)::BIGINT AS n_churned, avg(churned) AS churn_rate,
       sum(churned) / (SELECT nullif(sum(churned), 0) FROM settled) AS share_of_churn
FROM closed GROUP BY action
