WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT order_id, user_id,
  count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS orders_24h,
  CAST(coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,2)) AS spend_24h,
  lag(amount) OVER (PARTITION BY user_id ORDER BY event_time, order_id) AS prev_amount
FROM so
