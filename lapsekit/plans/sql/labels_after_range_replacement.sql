WITH broad AS (SELECT DISTINCT user_id, day FROM dated)
SELECT a.day, a.user_id, min(b.day) AS first_day,
       (count(*) FILTER (b.day BETWEEN a.day + 1 AND a.day + 27) = 0)::INT AS churned
FROM broad a JOIN broad b USING (user_id)
WHERE a.day BETWEEN '2014-01-01' AND '2014-07-19' AND month(a.day) <> 3
GROUP BY a.day, a.user_id
UNION ALL
SELECT day, user_id, first_day, churned FROM anchors WHERE month(day) = 3
