WITH per_user AS (
    SELECT user_id, count(*) AS n_events, histogram(action) AS counts,
           max(day) FILTER (action IN ('eduse', 'vprice', 'landan')) AS last_active_day
    FROM dated WHERE day <= '2014-07-31' GROUP BY user_id
)
SELECT user_id, n_events, last_active_day <= '2014-07-04' AS lapsed,
       [ln(1 + coalesce(counts[name], 0)) FOR name IN
           ['eduse', 'vprice', 'landan', 'ed20', 'ed50', 'clickpub',
            'custfav', 'custdom', 'custsubdom', 'custfbim', 'seo']
       ] AS usage
FROM per_user WHERE last_active_day IS NOT NULL
