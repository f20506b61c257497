WITH presence AS (
    SELECT c.day, period_days, user_id, bool_or(a.day < c.day) AS before, bool_or(a.day >= c.day) AS after
    FROM (SELECT * FROM range_days, period_lengths) c
    LEFT JOIN active a ON a.day >= c.day - period_days AND a.day < c.day + period_days
    GROUP BY c.day, period_days, user_id
)
SELECT day, period_days, count(*) FILTER (before) AS users_before, count(*) FILTER (after) AS users_after,
       count(*) FILTER (before AND after) AS retained, retained / nullif(users_before, 0) AS retention,
       day + period_days - 1 <= '2014-07-31' AS complete
FROM presence GROUP BY day, period_days
