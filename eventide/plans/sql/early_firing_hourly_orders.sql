WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), w AS (SELECT date_trunc('hour', event_time) AS window_start, k, event_time < date_trunc('hour', event_time) + k * INTERVAL 15 MINUTE AS inside FROM so, range(1, 5) r(k)),
c AS (SELECT window_start, window_start + k * INTERVAL 15 MINUTE AS fire_time, count(*) FILTER (WHERE inside) AS orders, k = 4 AS is_final FROM w GROUP BY window_start, k)
SELECT * FROM c WHERE orders > 0 OR fire_time > (SELECT min(c2.fire_time) FROM c c2 WHERE c2.window_start = c.window_start AND c2.orders > 0)
