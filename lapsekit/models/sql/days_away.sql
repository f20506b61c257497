SELECT day, user_id, if(churned = 1, 28, next_day - day)::INT AS days_away
FROM visits WHERE day BETWEEN '2014-01-01' AND '2014-07-04'
