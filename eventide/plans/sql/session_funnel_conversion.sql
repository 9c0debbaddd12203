WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
  FROM uac WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
sess AS (SELECT user_id, sid, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
  count(*) AS actions, count(*) FILTER (WHERE action = 'purchase') AS purchases,
  bool_or(action = 'view') AS v, bool_or(action = 'add_to_cart') AS c, bool_or(action = 'purchase') AS p FROM s GROUP BY 1, 2)
SELECT date_trunc('hour', session_start) AS hour_start, count(*) AS sessions, count(*) FILTER (WHERE v) AS with_view,
  count(*) FILTER (WHERE c) AS with_cart, count(*) FILTER (WHERE p) AS with_purchase,
  count(*) FILTER (WHERE p) / count(*) AS conversion FROM sess GROUP BY 1
