WITH RECURSIVE all_levels AS (SELECT n::INT AS level FROM range(8) t(n)),
weekly AS (
    SELECT c.user_id, c.monday, count(a.day)::INT AS level
    FROM (
        SELECT user_id, DATE '2013-12-30' + 7 * n::INT AS monday
        FROM starts, range(30) t(n) WHERE first_day <= monday + 6
    ) c
    LEFT JOIN active a ON a.user_id = c.user_id AND a.day BETWEEN c.monday AND c.monday + 6
    GROUP BY c.user_id, c.monday
),
moves AS (
    SELECT a.level AS source, b.level AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.level) AS chance
    FROM weekly a JOIN weekly b ON b.user_id = a.user_id AND b.monday = a.monday + 7
    GROUP BY a.level, b.level
),
chances AS (
    SELECT a.level AS source, b.level AS target,
           coalesce(m.chance, (a.level = b.level AND a.level NOT IN (SELECT source FROM moves))::DOUBLE) AS chance
    FROM all_levels a CROSS JOIN all_levels b LEFT JOIN moves m ON m.source = a.level AND m.target = b.level
),
projected AS (
    SELECT 0 AS weeks_ahead, level,
           (SELECT count(*) FROM weekly w WHERE w.monday = '2014-07-21' AND w.level = l.level)::DOUBLE AS expected_users
    FROM all_levels l
    UNION ALL
    SELECT weeks_ahead + 1, target, sum(expected_users * chance)
    FROM projected JOIN chances ON source = level WHERE weeks_ahead < 26
    GROUP BY weeks_ahead, target
)
SELECT * FROM projected
