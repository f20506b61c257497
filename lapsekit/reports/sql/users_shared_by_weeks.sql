WITH weeks AS (SELECT DISTINCT date_trunc('week', day)::DATE AS week FROM range_days),
presence AS (
    SELECT a.week AS week_a, b.week AS week_b, user_id,
           bool_or(date_trunc('week', day) = a.week) AS in_a, bool_or(date_trunc('week', day) = b.week) AS in_b
    FROM weeks a JOIN weeks b ON a.week <= b.week LEFT JOIN active ON date_trunc('week', day) IN (a.week, b.week)
    GROUP BY a.week, b.week, user_id
)
SELECT week_a, week_b, count(*) FILTER (in_a AND in_b) AS shared_users, count(user_id) AS users_in_either
FROM presence GROUP BY week_a, week_b
