WITH known AS (
    SELECT DISTINCT user_id, day, coalesce(received::DATE, DATE '0001-01-01') AS since FROM combined_activity
)
SELECT DISTINCT a.day, a.user_id,
       (NOT EXISTS (
           FROM known b WHERE b.user_id = a.user_id AND b.day BETWEEN a.day + 1 AND a.day + 27 AND b.since <= a.day + 27
       ))::INT AS churned,
       a.day + 27 AS closed_on
FROM known a
WHERE a.day + 27 BETWEEN '2014-08-01' AND '2014-08-15' AND a.since <= a.day + 27
