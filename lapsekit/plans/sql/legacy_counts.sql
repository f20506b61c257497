SELECT day, user_id, action, lookback, greatest(n_events, 1) AS n_events, churned FROM windows
