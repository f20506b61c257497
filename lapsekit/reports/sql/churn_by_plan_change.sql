WITH tiers(name, tier) AS (VALUES ('free', 1), ('starter', 2), ('pro', 3), ('pro_yearly', 4)),
moves AS (
    SELECT e.plan AS previous_plan, p.plan, p.churned
    FROM panel p JOIN dated_activity e ON e.user_id = p.user_id AND e.day < p.day
    WHERE p.day <= '2014-07-04'
    QUALIFY row_number() OVER (PARTITION BY p.user_id, p.day ORDER BY e.ts DESC, e.plan DESC NULLS LAST) = 1
)
SELECT CASE sign(b.tier - a.tier) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' WHEN 0 THEN 'same' ELSE 'unranked' END
           AS move,
       a.name AS previous_plan, b.name AS plan,
       count(*) AS n_anchors, sum(churned)::BIGINT AS n_churned, avg(churned) AS churn_rate
FROM moves LEFT JOIN tiers a ON a.name = moves.previous_plan LEFT JOIN tiers b ON b.name = moves.plan
GROUP BY ALL
