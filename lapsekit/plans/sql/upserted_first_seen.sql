SELECT user_id, min(ts) AS first_ts, min(ts) FILTER (received IS NULL) AS previous_ts,
       CASE WHEN previous_ts IS NULL THEN 'inserted' WHEN first_ts < previous_ts THEN 'updated' ELSE 'unchanged' END
           AS change
FROM combined_activity GROUP BY user_id
