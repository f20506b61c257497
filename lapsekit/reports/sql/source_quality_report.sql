WITH per_user AS (
    SELECT action, user_id, count(*) AS n FROM log WHERE user_id IS NOT NULL GROUP BY action, user_id
)
SELECT a.action, count(e.action) AS n_rows,
       count(e.action) FILTER (user_id IS NULL) AS n_null_id,
       count(e.action) FILTER (ts IS NULL) AS n_null_time,
       count(e.action) - (SELECT count(*) FROM (SELECT DISTINCT * FROM log) d WHERE d.action = a.action) AS n_repeats,
       count(*) FILTER (ts::DATE NOT BETWEEN '2013-10-01' AND '2014-07-31') AS n_stray,
       304 - count(DISTINCT ts::DATE) FILTER (ts::DATE BETWEEN '2013-10-01' AND '2014-07-31') AS n_empty_days,
       count(DISTINCT user_id) AS n_users,
       (SELECT count(*) FROM per_user u ANTI JOIN active USING (user_id) WHERE u.action = a.action) AS n_never_active,
       (SELECT coalesce(max(n), 0) FROM per_user u WHERE u.action = a.action) AS max_user_rows
FROM actions a LEFT JOIN log e ON e.action = a.action
GROUP BY a.action
