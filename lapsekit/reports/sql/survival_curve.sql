WITH lives AS (
    SELECT date_trunc('month', first_day)::DATE AS cohort_month, max(churned) AS churned,
           (coalesce(min(day) FILTER (churned = 1), DATE '2014-07-04') - first_day)::INT AS duration
    FROM settled WHERE first_day >= '2014-01-01' GROUP BY user_id, first_day
),
steps AS (
    SELECT d.cohort_month, d.duration, count(*) AS n_at_risk,
           count(*) FILTER (l.duration = d.duration AND churned = 1) AS n_churned,
           count(*) FILTER (l.duration = d.duration AND churned = 0) AS n_censored
    FROM (SELECT DISTINCT cohort_month, duration FROM lives) d
    JOIN lives l ON l.cohort_month = d.cohort_month AND l.duration >= d.duration
    GROUP BY d.cohort_month, d.duration
)
SELECT *, product(1 - n_churned / n_at_risk) OVER (PARTITION BY cohort_month ORDER BY duration) AS survival FROM steps
