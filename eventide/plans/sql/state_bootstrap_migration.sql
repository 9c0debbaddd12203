SELECT user_id, count(DISTINCT action_id) AS count FROM user_actions GROUP BY 1
