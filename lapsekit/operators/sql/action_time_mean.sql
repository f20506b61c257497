SELECT day, user_id, action, lookback, time_mean, churned FROM windows
