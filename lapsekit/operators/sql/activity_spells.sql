WITH observed AS (SELECT * FROM visits WHERE day <= '2014-07-31'),
numbered AS (
    SELECT a.user_id, a.day, a.next_day, count(*)::INT AS spell_no
    FROM observed a JOIN observed b ON b.user_id = a.user_id AND b.day <= a.day
    WHERE b.previous_day IS NULL OR b.day - b.previous_day > 27
    GROUP BY a.user_id, a.day, a.next_day
)
SELECT user_id, spell_no, min(day) AS start_day, max(day) AS end_day, count(*) AS n_active_days,
       if(max(next_day) BETWEEN max(day) + 1 AND '2014-07-31', max(next_day) - max(day), NULL)::INT AS days_to_return,
       max(day) <= '2014-07-04' AS ended
FROM numbered GROUP BY user_id, spell_no
