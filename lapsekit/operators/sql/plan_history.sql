WITH daily AS (
    SELECT user_id, day, plan FROM dated_activity WHERE plan IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY ts DESC, plan DESC) = 1
),
marked AS (
    SELECT a.*,
           (SELECT max(day) FROM daily b WHERE b.user_id = a.user_id AND b.day < a.day AND b.plan <> a.plan) AS before,
           (SELECT min(day) FROM daily b WHERE b.user_id = a.user_id AND b.day > a.day AND b.plan <> a.plan) AS valid_to
    FROM daily a
)
SELECT m.user_id, min(m.day) AS valid_from, m.valid_to, m.plan, p.plan AS previous_plan, count(*) AS n_days
FROM marked m LEFT JOIN daily p ON p.user_id = m.user_id AND p.day = m.before
GROUP BY m.user_id, m.valid_to, m.plan, p.plan
