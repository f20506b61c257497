WITH cells AS (SELECT * FROM (SELECT * FROM actions, lookbacks) LEFT JOIN windows USING (action, lookback)),
feature_values AS (
    SELECT action || '_count_' || lookback AS output, n_events <> 0 AS is_set, churned FROM cells
    UNION ALL SELECT action || '_variance_' || lookback, time_variance <> 0, churned FROM cells
    UNION ALL SELECT action || '_last', last_ts IS NOT NULL, churned FROM cells WHERE lookback = 0
    UNION ALL SELECT action || '_mean_' || lookback, time_mean <> 0, churned FROM cells WHERE action IN ('ed20', 'ed50')
)
SELECT output, count(churned) AS n_rows, count(*) FILTER (is_set) AS n_set, count(*) FILTER (churned = 1) AS n_churned
FROM feature_values GROUP BY output
UNION ALL SELECT 'rollup', count(*), NULL, NULL FROM periods
UNION ALL SELECT 'activity', count(*), NULL, NULL FROM (SELECT DISTINCT * FROM activity_log)
UNION ALL SELECT 'first_seen', count(*), NULL, NULL FROM (SELECT DISTINCT user_id FROM activity_log)
UNION ALL SELECT 'active_days', count(*), NULL, NULL FROM (SELECT DISTINCT ts::DATE, user_id, plan FROM activity_log)
UNION ALL SELECT 'labels', count(*), NULL, count(*) FILTER (churned = 1) FROM anchors
