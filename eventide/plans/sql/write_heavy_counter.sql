WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions)
SELECT action_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY arrival_time, action_id) AS running_count FROM ua
