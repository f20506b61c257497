WITH gone AS (
    SELECT user_id, max(day) AS last_active_day FROM active WHERE day <= '2014-07-31'
    GROUP BY user_id HAVING max(day) <= '2014-07-04'
)
SELECT user_id, last_active_day, min(ts) AS return_ts, (min(day) - last_active_day)::INT AS days_away,
       if(days_away >= 28, 'winback', 'false_churn') AS kind
FROM gone JOIN delivered_activity USING (user_id)
WHERE day > last_active_day AND ts <= received
GROUP BY user_id, last_active_day
