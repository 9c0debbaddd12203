SELECT CAST(event_time AS DATE) AS event_date, lower(trim(action)) AS action, count(DISTINCT action_id) AS rows FROM user_actions GROUP BY 1, 2
