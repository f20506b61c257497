WITH broad AS (SELECT DISTINCT user_id, day FROM dated),
pairs AS (
    SELECT date_trunc('month', a.day)::DATE AS month, a.user_id,
           CASE s.churned WHEN 1 THEN 'churned' WHEN 0 THEN 'retained' ELSE 'absent' END AS narrow_label,
           if(EXISTS (FROM broad b WHERE b.user_id = a.user_id AND b.day BETWEEN a.day + 1 AND a.day + 27),
              'retained', 'churned') AS broad_label
    FROM broad a LEFT JOIN settled s ON s.user_id = a.user_id AND s.day = a.day
    WHERE a.day BETWEEN '2014-01-01' AND '2014-07-04'
)
SELECT month, narrow_label, broad_label, count(*) AS n_pairs, count(DISTINCT user_id) AS n_users
FROM pairs GROUP BY month, narrow_label, broad_label
