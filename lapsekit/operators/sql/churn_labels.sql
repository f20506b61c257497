SELECT day, user_id, first_day, churned, plan, day + 27 <= '2014-07-31' AS label_complete FROM panel
