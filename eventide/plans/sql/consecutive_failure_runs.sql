WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), f AS (SELECT *, action = 'login_fail' AS isf,
   row_number() OVER (PARTITION BY user_id ORDER BY event_time, action_id) - row_number() OVER (PARTITION BY user_id, action = 'login_fail' ORDER BY event_time, action_id) AS g FROM uac)
SELECT user_id, min(event_time) AS run_start, max(event_time) AS run_end, CAST(count(*) AS INTEGER) AS fails
FROM f WHERE isf GROUP BY user_id, g HAVING count(*) >= 3
