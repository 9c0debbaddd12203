WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), t AS (SELECT DISTINCT user_id, event_time FROM uac),
n AS (SELECT *, lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS nx FROM t)
SELECT user_id, event_time AS last_event, event_time + INTERVAL 1 DAY AS alert_time FROM n
WHERE nx IS NULL OR nx >= event_time + INTERVAL 1 DAY
