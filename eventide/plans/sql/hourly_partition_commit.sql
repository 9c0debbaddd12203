WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE event_time IS NOT NULL),
w AS (SELECT *, max(event_time) OVER (ORDER BY arrival_time, action_id ROWS UNBOUNDED PRECEDING) - INTERVAL 5 MINUTE AS wm FROM ua),
h AS (SELECT date_trunc('hour', event_time) AS partition_start, count(*) AS rows FROM ua GROUP BY 1)
SELECT partition_start, rows, c IS NOT NULL AS committed, c AS commit_arrival FROM h,
  LATERAL (SELECT min(struct_pack(a := arrival_time, i := action_id)).a AS c FROM w WHERE w.wm >= h.partition_start + INTERVAL 2 HOUR)
