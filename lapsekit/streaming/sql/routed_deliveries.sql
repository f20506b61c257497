SELECT if(status = 'accepted', action, 'quarantine') AS destination, received::DATE AS received_day,
       count(*) AS n_deliveries, count(*) FILTER (status = 'accepted' AND day < received::DATE) AS n_late
FROM deliveries GROUP BY destination, received_day
