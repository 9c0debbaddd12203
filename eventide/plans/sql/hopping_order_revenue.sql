WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), w AS (SELECT so.*, time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start FROM so, range(0, 4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue FROM w GROUP BY 1
