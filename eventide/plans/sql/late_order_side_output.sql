WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), wm AS (SELECT *, max(event_time) OVER (ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 20 SECOND - INTERVAL 1 MILLISECOND AS watermark FROM so)
SELECT order_id, date_trunc('hour', event_time) AS window_start,
  coalesce(watermark >= date_trunc('hour', event_time) + INTERVAL 1 HOUR + INTERVAL 30 MINUTE - INTERVAL 1 MILLISECOND, false) AS is_late FROM wm
