SELECT user_id, ts, plan, bool_and(from_feed) AS appended
FROM (
    SELECT user_id, ts, plan, FALSE AS from_feed FROM activity_log
    UNION ALL SELECT user_id, ts, plan, TRUE FROM delivered_activity
)
GROUP BY user_id, ts, plan
