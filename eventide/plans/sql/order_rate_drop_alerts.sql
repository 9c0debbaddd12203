WITH o AS (SELECT order_id, date_trunc('minute', any_value(event_time)) AS m FROM shop_orders
           WHERE event_time IS NOT NULL GROUP BY 1),
minutes AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS m FROM o),
c AS (SELECT minutes.m, count(order_id) AS n FROM minutes LEFT JOIN o USING (m) GROUP BY 1),
p AS (SELECT m, n, lag(n) OVER (ORDER BY m) AS before FROM c)
SELECT m AS minute_start, n AS orders, before AS previous_orders, 1 - n / before AS drop FROM p WHERE n * 2 < before
