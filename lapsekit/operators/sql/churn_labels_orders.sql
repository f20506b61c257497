WITH order_days AS (
    SELECT o_custkey AS user_id, o_orderdate::DATE AS day, o_orderstatus AS plan
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY o_orderdate DESC, plan DESC NULLS LAST) = 1
)
SELECT a.day, a.user_id, min(b.day) AS first_day,
       (count(*) FILTER (b.day BETWEEN a.day + 1 AND a.day + 27) = 0)::INT AS churned, a.plan
FROM order_days a JOIN order_days b USING (user_id)
WHERE a.day BETWEEN '1995-01-01' AND '2001-08-01'
GROUP BY a.day, a.user_id, a.plan
