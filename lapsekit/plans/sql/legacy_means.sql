SELECT day, user_id, action, lookback, digit_mean AS time_mean, churned FROM windows WHERE action IN ('ed20', 'ed50')
