WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), c AS (SELECT user_id, date_trunc('minute', event_time) AS minute_start, count(*) AS n FROM uac GROUP BY 1, 2)
SELECT user_id, minute_start, least(n, 5) AS passed, greatest(n - 5, 0) AS dropped FROM c
