WITH seen AS (SELECT DISTINCT user_id, day FROM combined_activity),
labelled AS (
    SELECT a.day, a.user_id, (count(*) FILTER (b.day BETWEEN a.day + 1 AND a.day + 27) = 0)::INT AS churned
    FROM seen a JOIN seen b USING (user_id)
    WHERE a.day BETWEEN '2014-01-01' AND '2014-08-20'
    GROUP BY a.day, a.user_id
),
timed AS (SELECT *, epoch(date_trunc('second', ts))::HUGEINT AS secs FROM combined),
cells AS (
    SELECT c.*, count(ts) AS n_events, max(ts) AS last_ts, coalesce(sum(secs)::DOUBLE / count(ts), 0) AS time_mean,
           coalesce((count(ts) * sum(secs * secs) - sum(secs) * sum(secs))::DOUBLE / count(ts) / count(ts), 0)
               AS time_variance
    FROM (SELECT * FROM labelled, actions, lookbacks) c
    LEFT JOIN timed e ON e.user_id = c.user_id AND e.action = c.action AND e.day < c.day
        AND e.day >= if(c.lookback = 0, DATE '0001-01-01', c.day - c.lookback)
    GROUP BY ALL
)
SELECT concat_ws('_', action, family, if(family = 'last', NULL, lookback)) AS output, day, user_id,
       CASE family WHEN 'count' THEN n_events WHEN 'variance' THEN time_variance WHEN 'mean' THEN time_mean
            ELSE sign(n_events) END::DOUBLE AS value,
       if(family = 'last', last_ts, NULL) AS last_ts, churned
FROM cells, (VALUES ('count'), ('last'), ('mean'), ('variance')) families(family)
WHERE (family != 'last' OR lookback = 0) AND (family != 'mean' OR action IN ('ed20', 'ed50'))
