WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS r
  FROM uac WINDOW w AS (PARTITION BY user_id ORDER BY event_time, action_id)),
s AS (SELECT *, sum(r) OVER (PARTITION BY user_id ORDER BY event_time, action_id ROWS UNBOUNDED PRECEDING) AS seg FROM g)
SELECT action_id, user_id, event_time, row_number() OVER (PARTITION BY user_id, seg ORDER BY event_time, action_id) AS live_count FROM s
