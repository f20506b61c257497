SELECT delivery_id, status, action, user_id, if(status = 'accepted', ts, NULL) AS ts, plan FROM deliveries
