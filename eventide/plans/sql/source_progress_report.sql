WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions), s AS (SELECT source, count(*) AS rows, max(event_time) AS max_event_time, max(arrival_time) AS last_arrival FROM ua GROUP BY 1),
i AS (SELECT *, last_arrival < (SELECT max(last_arrival) FROM s) - INTERVAL 1 HOUR AS idle FROM s)
SELECT source, rows, max_event_time, last_arrival, idle,
  (NOT idle) AND max_event_time < (SELECT max(max_event_time) FROM i WHERE NOT idle) - INTERVAL 30 MINUTE AS drifting,
  (SELECT min(max_event_time) FROM i WHERE NOT idle) AS combined_watermark FROM i
