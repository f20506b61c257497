WITH delays AS (
    SELECT date_trunc('month', first_day)::DATE AS cohort_month, c.action,
           floor(epoch(min(ts) - first_ts))::BIGINT AS delay
    FROM (SELECT * FROM starts, actions WHERE first_day BETWEEN '2014-01-01' AND '2014-06-30') c
    LEFT JOIN dated e ON e.user_id = c.user_id AND e.action = c.action
        AND ts >= first_ts AND ts < first_ts + INTERVAL 28 DAY
    GROUP BY c.user_id, first_day, first_ts, c.action
)
SELECT cohort_month, action, count(*) AS n_users, count(delay) AS n_adopters,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 9 + 9) // 10] AS p90_seconds
FROM delays GROUP BY cohort_month, action
