WITH cells AS (SELECT *, 'count' AS counts, 'mean' AS means, 'variance' AS variances FROM windows),
wide_counts AS (
    PIVOT cells
    ON action IN (eduse, vprice, landan, ed20, ed50, clickpub, custfav, custdom, custsubdom, custfbim, seo),
       counts IN ('count'), lookback IN (0, 1, 2, 7, 28)
    USING max(n_events) GROUP BY day, user_id, first_day, churned
),
wide_recency AS (
    PIVOT (FROM cells WHERE lookback = 0)
    ON action IN (eduse, vprice, landan, ed20, ed50, clickpub, custfav, custdom, custsubdom, custfbim, seo)
    USING max(last_ts) AS "last", max((last_ts IS NOT NULL)::INT) AS has_done,
          max((day - coalesce(last_ts::DATE, first_day))::INT) AS days_since
    GROUP BY day, user_id
),
wide_means AS (
    PIVOT cells
    ON action IN (eduse, vprice, landan, ed20, ed50, clickpub, custfav, custdom, custsubdom, custfbim, seo),
       means IN ('mean'), lookback IN (0, 1, 2, 7, 28)
    USING max(time_mean) GROUP BY day, user_id
),
wide_variances AS (
    PIVOT cells
    ON action IN (eduse, vprice, landan, ed20, ed50, clickpub, custfav, custdom, custsubdom, custfbim, seo),
       variances IN ('variance'), lookback IN (0, 1, 2, 7, 28)
    USING max(time_variance) GROUP BY day, user_id
)
SELECT day, user_id, first_day, churned, plan,
       COLUMNS('^eduse_'), COLUMNS('^vprice_'), COLUMNS('^landan_'), COLUMNS('^ed20_'), COLUMNS('^ed50_'),
       COLUMNS('^clickpub_'), COLUMNS('^custfav_'), COLUMNS('^custdom_'), COLUMNS('^custsubdom_'),
       COLUMNS('^custfbim_'), COLUMNS('^seo_')
FROM wide_counts
JOIN (SELECT day, user_id, plan FROM panel) USING (day, user_id)
JOIN wide_recency USING (day, user_id)
JOIN wide_means USING (day, user_id)
JOIN wide_variances USING (day, user_id)
