WITH a AS (SELECT DISTINCT ON (action_id) action_id, user_id, event_time FROM user_actions WHERE event_time IS NOT NULL),
g AS (SELECT a.action_id, a.user_id, a.event_time, arg_max(c.segment, (c.updated_at, c.segment)) AS segment
  FROM a LEFT JOIN accounts c ON c.user_id = a.user_id AND c.updated_at <= a.event_time AND c.segment IS NOT NULL GROUP BY 1, 2, 3),
i AS (SELECT *, event_time + CASE WHEN segment = 'vip' THEN INTERVAL 1 HOUR ELSE INTERVAL 30 MINUTE END AS until FROM g),
r AS (SELECT *, max(until) OVER (PARTITION BY user_id ORDER BY event_time, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM i),
s AS (SELECT *, sum(CASE WHEN reach IS NULL OR event_time > reach THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY event_time, action_id) AS n FROM r)
SELECT user_id, min(event_time) AS session_start, max(until) AS session_end, count(*) AS actions FROM s GROUP BY user_id, n
