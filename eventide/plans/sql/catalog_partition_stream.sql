WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE event_time IS NOT NULL)
SELECT CAST(event_time AS DATE) AS event_date, source, count(*) AS rows FROM ua WHERE CAST(event_time AS DATE) >= DATE '2025-03-17' GROUP BY 1, 2
