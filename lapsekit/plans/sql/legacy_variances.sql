SELECT day, user_id, action, lookback, digit_variance AS time_variance, churned FROM windows
