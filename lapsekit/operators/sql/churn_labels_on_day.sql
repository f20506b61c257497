SELECT day, user_id, first_day, churned, plan FROM panel WHERE day = '2014-06-17'
