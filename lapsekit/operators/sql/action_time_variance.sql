SELECT day, user_id, action, lookback, time_variance, churned FROM windows
