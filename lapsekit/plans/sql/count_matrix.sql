SELECT *
FROM (SELECT day, user_id, churned, action, 'count' AS family, lookback, n_events FROM windows)
PIVOT (
    max(n_events)
    FOR action IN ('eduse', 'vprice', 'landan', 'ed20', 'ed50', 'clickpub',
                   'custfav', 'custdom', 'custsubdom', 'custfbim', 'seo')
        family IN ('count')
        lookback IN (0, 1, 2, 7, 28)
)
