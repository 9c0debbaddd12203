WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), w AS (SELECT so.*, date_trunc('day', event_time) AS window_start, k FROM so, range(1, 25) r(k)
  WHERE event_time < date_trunc('day', event_time) + k * INTERVAL 1 HOUR)
SELECT window_start, window_start + k * INTERVAL 1 HOUR AS window_end, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue FROM w GROUP BY 1, 2
