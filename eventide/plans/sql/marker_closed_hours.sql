WITH a AS (SELECT DISTINCT ON (action_id) action_id, source, lower(trim(action)) AS action, event_time, arrival_time FROM user_actions WHERE event_time IS NOT NULL),
w AS (SELECT *, date_trunc('hour', event_time) AS hour_start, max(CASE WHEN action = 'logout' THEN event_time END) OVER
  (PARTITION BY source ORDER BY arrival_time, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM a),
h AS (SELECT source, hour_start, count(*) FILTER (WHERE before IS NULL OR before < hour_start + INTERVAL 1 HOUR) AS on_time,
  count(*) FILTER (WHERE before >= hour_start + INTERVAL 1 HOUR) AS late FROM w GROUP BY 1, 2)
SELECT h.source, h.hour_start, on_time, late, min(m.arrival_time) AS closed_at
FROM h LEFT JOIN a m ON m.source = h.source AND m.action = 'logout' AND m.event_time >= h.hour_start + INTERVAL 1 HOUR GROUP BY ALL
