WITH banded AS (
    SELECT action, (SELECT max(lookback) FROM lookbacks WHERE lookback <= received::DATE - day) AS days_late_from,
           count(*) AS n_deliveries
    FROM delivered GROUP BY 1, 2
)
SELECT a.*,
       sum(b.n_deliveries) FILTER (coalesce(b.days_late_from, -1) <= coalesce(a.days_late_from, -1))
           / sum(b.n_deliveries) AS share_so_far
FROM banded a JOIN banded b USING (action)
GROUP BY a.action, a.days_late_from, a.n_deliveries
