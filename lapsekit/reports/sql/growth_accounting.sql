SELECT c.day,
       count(*) FILTER (v.day = c.day AND previous_day IS NULL) AS n_new,
       count(*) FILTER (v.day = c.day AND v.day - previous_day <= 27) AS n_continuing,
       count(*) FILTER (v.day = c.day AND v.day - previous_day >= 28) AS n_resurrected,
       count(*) FILTER (v.day = c.day - 28 AND churned = 1) AS n_lapsed,
       count(DISTINCT user_id) FILTER (v.day >= c.day - 27) AS n_live
FROM range_days c LEFT JOIN visits v ON v.day BETWEEN c.day - 28 AND c.day
GROUP BY c.day
