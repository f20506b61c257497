SELECT day, user_id, action, lookback, n_events, churned FROM windows
