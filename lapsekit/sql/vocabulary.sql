-- The terms in which the SQL definitions are stated, for the web product's tables and settings.
WITH
actions(action) AS (
    VALUES ('eduse'), ('vprice'), ('landan'), ('ed20'), ('ed50'), ('clickpub'),
           ('custfav'), ('custdom'), ('custsubdom'), ('custfbim'), ('seo')
),
lookbacks(lookback) AS (VALUES (0), (1), (2), (7), (28)),
period_lengths(period_days) AS (VALUES (1), (2), (7), (28)),
range_days AS (SELECT DATE '2014-01-01' + n::INT AS day FROM range(200) t(n)),
periods AS (
    SELECT day, 1000 + period_days AS period_id, day AS first_day, day + period_days - 1 AS last_day
    FROM range_days, period_lengths
    UNION ALL
    SELECT day, 2000 + period_days, day - period_days, day - 1 FROM range_days, period_lengths
),
-- Every row of the action tables.
log AS (
    SELECT id AS user_id, 'eduse' AS action, time AS ts, plan FROM eduse
    UNION ALL SELECT id, 'vprice', time, plan FROM vprice
    UNION ALL SELECT id, 'landan', time, plan FROM landan
    UNION ALL SELECT id, 'ed20', time, NULL FROM ed20
    UNION ALL SELECT id, 'ed50', time, NULL FROM ed50
    UNION ALL SELECT id, 'clickpub', time, NULL FROM clickpub
    UNION ALL SELECT id, 'custfav', time, NULL FROM custfav
    UNION ALL SELECT id, 'custdom', time, NULL FROM custdom
    UNION ALL SELECT id, 'custsubdom', time, NULL FROM custsubdom
    UNION ALL SELECT id, 'custfbim', time, NULL FROM custfbim
    UNION ALL SELECT id, 'seo', time, NULL FROM seo
),
activity_log AS (SELECT user_id, ts, plan FROM log WHERE action IN ('eduse', 'vprice', 'landan')),
-- The rows that have a user and a time, with the time read as seconds and as digits.
dated AS (
    SELECT *, ts::DATE AS day,
           epoch(date_trunc('second', ts))::HUGEINT AS secs, strftime(ts, '%Y%m%d%H%M%S')::HUGEINT AS digits
    FROM log WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
dated_activity AS (SELECT user_id, day, ts, plan FROM dated WHERE action IN ('eduse', 'vprice', 'landan')),
active AS (SELECT DISTINCT user_id, day FROM dated_activity),
starts AS (SELECT user_id, min(ts) AS first_ts, min(day) AS first_day FROM dated_activity GROUP BY user_id),
visits AS (
    SELECT a.user_id, a.day, min(b.day) AS first_day,
           max(b.day) FILTER (b.day < a.day) AS previous_day,
           min(b.day) FILTER (b.day > a.day) AS next_day,
           count(*) FILTER (b.day < a.day) AS earlier_days,
           (count(*) FILTER (b.day BETWEEN a.day + 1 AND a.day + 27) = 0)::INT AS churned
    FROM active a JOIN active b USING (user_id)
    GROUP BY a.user_id, a.day
),
anchors AS (SELECT day, user_id, first_day, churned FROM visits WHERE day BETWEEN '2014-01-01' AND '2014-07-19'),
settled AS (SELECT * FROM anchors WHERE day <= '2014-07-04'),
panel AS (
    SELECT a.*, e.plan
    FROM anchors a JOIN dated_activity e ON e.user_id = a.user_id AND e.day = a.day
    QUALIFY row_number() OVER (PARTITION BY a.user_id, a.day ORDER BY e.ts DESC, e.plan DESC NULLS LAST) = 1
),
-- Each anchor, action and lookback, with the statistics of the events in that window.
filled_windows AS (
    SELECT a.day, a.user_id, e.action, lookback, count(*) AS n_events, min(e.ts) AS first_ts, max(e.ts) AS last_ts,
           sum(secs)::DOUBLE / count(*) AS time_mean,
           sum(digits)::DOUBLE / count(*) AS digit_mean,
           (count(*) * sum(secs * secs) - sum(secs) * sum(secs))::DOUBLE / count(*) / count(*) AS time_variance,
           (count(*) * sum((digits - 20140101000000) * (digits - 20140101000000))
               - sum(digits - 20140101000000) * sum(digits - 20140101000000))::DOUBLE
               / count(*) / count(*) AS digit_variance
    FROM anchors a
    JOIN dated e ON e.user_id = a.user_id AND e.day < a.day
    JOIN lookbacks ON lookback = 0 OR e.day >= a.day - lookback
    GROUP BY a.day, a.user_id, e.action, lookback
),
windows AS (
    SELECT day, user_id, action, lookback, first_day, churned, coalesce(n_events, 0) AS n_events, first_ts, last_ts,
           coalesce(time_mean, 0) AS time_mean, coalesce(time_variance, 0) AS time_variance,
           coalesce(digit_mean, 0) AS digit_mean, coalesce(digit_variance, 0) AS digit_variance
    FROM (SELECT * FROM anchors, actions, lookbacks) LEFT JOIN filled_windows USING (day, user_id, action, lookback)
),
-- Each delivery of the feed once, with the first check that it fails.
deliveries AS (
    SELECT delivery_id, received, action, id AS user_id, plan, ts, ts::DATE AS day,
           CASE WHEN action IS NULL OR action NOT IN (SELECT action FROM actions) THEN 'bad_action'
                WHEN id IS NULL THEN 'no_id'
                WHEN ts IS NULL OR year(ts) < 1 OR strftime(ts, '%Y-%m-%d %H:%M:%S') <> time THEN 'bad_time'
                ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS ts FROM action_feed)
),
delivered AS (SELECT * FROM deliveries WHERE status = 'accepted'),
delivered_activity AS (SELECT * FROM delivered WHERE action IN ('eduse', 'vprice', 'landan')),
-- Table rows, which have no receipt time, and valid deliveries together.
combined AS (
    SELECT user_id, action, day, ts, plan, NULL::TIMESTAMP AS received FROM dated
    UNION ALL SELECT user_id, action, day, ts, plan, received FROM delivered
),
combined_activity AS (SELECT * FROM combined WHERE action IN ('eduse', 'vprice', 'landan'))
