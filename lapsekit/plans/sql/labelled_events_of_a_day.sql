SELECT action, e.user_id, ts, plan, first_day, churned
FROM log e LEFT JOIN anchors a ON a.user_id = e.user_id AND a.day = e.ts::DATE
WHERE e.ts::DATE = '2014-06-17'
