SELECT user_id, count(*) - 1 AS repeats, (max(day) - min(day))::INT AS span_days,
       (DATE '2014-07-31' - min(day))::INT AS age_days
FROM active WHERE day <= '2014-07-31'
GROUP BY user_id HAVING min(day) >= '2013-10-01'
