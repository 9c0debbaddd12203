WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions), u AS (SELECT user_id, count(*) AS actions FROM ua GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY actions DESC, user_id) AS INTEGER) AS rank, user_id, actions,
       actions / (SELECT count(*) FROM ua) AS share FROM u ORDER BY actions DESC, user_id LIMIT 10
