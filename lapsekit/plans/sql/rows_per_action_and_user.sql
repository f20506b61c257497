SELECT action, user_id, count(*) AS n_rows, count(DISTINCT ts::DATE) AS n_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM log GROUP BY action, user_id
