SELECT day, user_id, action, last_ts, (last_ts IS NOT NULL)::INT AS has_done,
       (day - coalesce(last_ts::DATE, first_day))::INT AS days_since, churned
FROM windows WHERE lookback = 0
