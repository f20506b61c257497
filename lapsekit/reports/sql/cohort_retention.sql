WITH members AS (
    SELECT user_id, first_day, date_trunc('week', first_day)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', first_day)) AS cohort_size
    FROM starts WHERE first_day BETWEEN '2014-01-01' AND '2014-07-19'
)
SELECT cohort_week, ((day - first_day) // 7)::INT AS week_no, count(DISTINCT user_id) AS n_users, cohort_size,
       n_users / cohort_size AS retention
FROM members JOIN active USING (user_id)
WHERE day <= '2014-07-31'
GROUP BY cohort_week, week_no, cohort_size
