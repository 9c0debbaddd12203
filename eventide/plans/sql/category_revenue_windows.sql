WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), pv AS (SELECT DISTINCT product_id, version_time, category, price, active FROM product_versions),
w AS (SELECT so.*, max(event_time) OVER (ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND - INTERVAL 1 MILLISECOND AS wm FROM so),
m AS (SELECT w.*, (SELECT arg_max(struct_pack(category := category, price := price, active := active), version_time) FROM pv WHERE pv.product_id = w.product_id AND pv.version_time <= w.event_time) AS v,
  date_trunc('minute', event_time) AS window_start FROM w)
SELECT lower(trim(v.category)) AS category, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS orders,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(quantity * v.price), 0) AS DECIMAL(38,2)) AS revenue
FROM m WHERE v IS NOT NULL AND v.active AND v.price IS NOT NULL AND NOT coalesce(wm >= window_start + INTERVAL 1 MINUTE + INTERVAL 10 MINUTE - INTERVAL 1 MILLISECOND, false)
GROUP BY 1, 2, 3
