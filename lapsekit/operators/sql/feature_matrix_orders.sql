WITH priorities(action) AS (VALUES ('p1'), ('p2'), ('p3'), ('p4'), ('p5'), ('other')),
placed AS (
    SELECT o_custkey AS user_id, coalesce(action, 'other') AS action, o_orderdate AS ts, o_orderdate::DATE AS day,
           o_orderstatus AS plan, epoch(date_trunc('second', o_orderdate))::HUGEINT AS secs
    FROM orders LEFT JOIN priorities ON action = 'p' || split_part(o_orderpriority, '-', 1)
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
order_days AS (
    SELECT a.day, a.user_id, min(b.day) AS first_day,
           (count(*) FILTER (b.day BETWEEN a.day + 1 AND a.day + 27) = 0)::INT AS churned,
           first(a.plan ORDER BY a.ts DESC, a.plan DESC NULLS LAST) AS plan
    FROM placed a JOIN placed b USING (user_id)
    WHERE a.day BETWEEN '1995-01-01' AND '2001-08-01'
    GROUP BY a.day, a.user_id
),
cells AS (
    SELECT c.*, 'count' AS counts, 'mean' AS means, 'variance' AS variances, count(ts) AS n_events, max(ts) AS last_ts,
           coalesce(sum(secs)::DOUBLE / count(ts), 0) AS time_mean,
           coalesce((count(ts) * sum(secs * secs) - sum(secs) * sum(secs))::DOUBLE / count(ts) / count(ts), 0)
               AS time_variance
    FROM (SELECT * FROM order_days, priorities, lookbacks) c
    LEFT JOIN placed e ON e.user_id = c.user_id AND e.action = c.action AND e.day < c.day
        AND e.day >= if(c.lookback = 0, DATE '0001-01-01', c.day - c.lookback)
    GROUP BY ALL
),
wide_counts AS (
    PIVOT cells ON action IN (p1, p2, p3, p4, p5, other), counts IN ('count'), lookback IN (0, 1, 2, 7, 28)
    USING max(n_events) GROUP BY day, user_id, first_day, churned
),
wide_recency AS (
    PIVOT (FROM cells WHERE lookback = 0) ON action IN (p1, p2, p3, p4, p5, other)
    USING max(last_ts) AS "last", max((last_ts IS NOT NULL)::INT) AS has_done,
          max((day - coalesce(last_ts::DATE, first_day))::INT) AS days_since
    GROUP BY day, user_id
),
wide_means AS (
    PIVOT cells ON action IN (p1, p2, p3, p4, p5, other), means IN ('mean'), lookback IN (0, 1, 2, 7, 28)
    USING max(time_mean) GROUP BY day, user_id
),
wide_variances AS (
    PIVOT cells ON action IN (p1, p2, p3, p4, p5, other), variances IN ('variance'), lookback IN (0, 1, 2, 7, 28)
    USING max(time_variance) GROUP BY day, user_id
)
SELECT day, user_id, first_day, churned, plan,
       COLUMNS('^p1_'), COLUMNS('^p2_'), COLUMNS('^p3_'), COLUMNS('^p4_'), COLUMNS('^p5_'), COLUMNS('^other_')
FROM wide_counts
JOIN (SELECT day, user_id, plan FROM order_days) USING (day, user_id)
JOIN wide_recency USING (day, user_id)
JOIN wide_means USING (day, user_id)
JOIN wide_variances USING (day, user_id)
