WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), k AS (SELECT * FROM uac WHERE action IN ('login_fail', 'login_success')),
g AS (SELECT *, coalesce(sum(CASE WHEN action = 'login_success' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY event_time, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp FROM k),
s AS (SELECT user_id, grp, event_time AS success_time, ip AS success_ip FROM g WHERE action = 'login_success'),
m AS (SELECT s.user_id, s.success_time, s.success_ip, min(f.event_time) AS first_fail, count(*) AS fails
  FROM g f JOIN s ON f.user_id = s.user_id AND f.grp = s.grp
  WHERE f.action = 'login_fail' AND s.success_time - f.event_time < INTERVAL 1 MINUTE GROUP BY 1, 2, 3, s.grp)
SELECT user_id, first_fail, CAST(fails AS INTEGER) AS fails, success_time, success_ip FROM m WHERE fails >= 3
