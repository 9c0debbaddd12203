WITH a AS (SELECT DISTINCT ON (action_id) action_id, user_id, event_time FROM user_actions
           WHERE event_time IS NOT NULL AND lower(trim(action)) = 'login_fail'),
n AS (SELECT *, lead(event_time, 2) OVER (PARTITION BY user_id ORDER BY event_time, action_id) AS third FROM a)
SELECT action_id AS first_id, user_id, event_time AS first_fail, third AS third_fail
FROM n WHERE third < event_time + INTERVAL 1 MINUTE
