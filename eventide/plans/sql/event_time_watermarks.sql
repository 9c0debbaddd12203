WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), wm AS (SELECT *, max(event_time) OVER (ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 20 SECOND - INTERVAL 1 MILLISECOND AS watermark FROM so)
SELECT order_id, arrival_time, event_time, watermark, coalesce(event_time <= watermark, false) AS is_behind FROM wm
