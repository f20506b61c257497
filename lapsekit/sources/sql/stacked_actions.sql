SELECT user_id, action, ts, plan FROM log
