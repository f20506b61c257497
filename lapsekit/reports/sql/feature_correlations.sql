WITH variables AS (
    SELECT day, user_id, action || '_count_' || lookback AS name, ln(1 + n_events) AS value
    FROM windows WHERE day <= '2014-07-04'
    UNION ALL SELECT day, user_id, 'churned', churned FROM settled
),
names AS (SELECT action || '_count_' || lookback AS name FROM actions, lookbacks UNION ALL SELECT 'churned'),
coefficients AS (
    SELECT a.name AS name_a, b.name AS name_b, corr(a.value, b.value) AS correlation
    FROM variables a JOIN variables b ON a.day = b.day AND a.user_id = b.user_id AND a.name < b.name
    GROUP BY a.name, b.name
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT a.name AS name_a, b.name AS name_b, (SELECT count(*) FROM settled) AS n_anchors, correlation
FROM names a JOIN names b ON a.name < b.name LEFT JOIN coefficients c ON c.name_a = a.name AND c.name_b = b.name
