SELECT action, lookback, count(day) AS n_anchors, count(*) FILTER (n_events = 0) AS n_count_changed,
       count(*) FILTER (spans_minutes) AS n_variance_changed,
       max(digit_variance / time_variance) FILTER (spans_minutes) AS max_variance_ratio
FROM (SELECT * FROM actions, lookbacks)
LEFT JOIN (SELECT *, date_trunc('minute', first_ts) < date_trunc('minute', last_ts) AS spans_minutes FROM windows)
    USING (action, lookback)
GROUP BY action, lookback
