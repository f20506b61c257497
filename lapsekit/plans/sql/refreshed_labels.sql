WITH closing AS (
    SELECT user_id, day, plan FROM combined_activity
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY ts DESC, plan DESC NULLS LAST) = 1
),
rebuilt AS (
    SELECT a.day, a.user_id, min(b.day) AS first_day,
           (count(*) FILTER (b.day BETWEEN a.day + 1 AND a.day + 27) = 0)::INT AS churned, a.plan
    FROM closing a JOIN closing b USING (user_id)
    WHERE a.day BETWEEN '2014-01-01' AND '2014-07-19'
    GROUP BY a.day, a.user_id, a.plan
)
SELECT r.*,
       CASE WHEN p.day IS NULL THEN 'inserted'
            WHEN p.first_day = r.first_day AND p.churned = r.churned AND p.plan IS NOT DISTINCT FROM r.plan
                THEN 'unchanged'
            ELSE 'updated' END AS change
FROM rebuilt r LEFT JOIN panel p ON p.day = r.day AND p.user_id = r.user_id
