WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions)
SELECT user_id, count(*) AS actions, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS spend FROM ua GROUP BY 1
