WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), w AS (SELECT *, max(event_time) OVER (ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS wm,
  date_trunc('hour', event_time) AS window_start FROM so),
c AS (SELECT window_start, count(*) FILTER (WHERE NOT coalesce(wm >= window_start + INTERVAL 1 HOUR, false)) AS streamed, count(*) AS recomputed FROM w GROUP BY 1)
SELECT window_start, streamed, recomputed, recomputed - streamed AS delta FROM c WHERE streamed <> 0 OR recomputed <> 0
