WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE event_time IS NOT NULL)
SELECT CAST(event_time AS DATE) AS day, lower(trim(action)) AS action, count(*) AS actions FROM ua GROUP BY 1, 2
